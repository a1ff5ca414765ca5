-- Wide project-by-company fact as of 2024-09-30 (all columns the reports use).
-- depends: enriched_companies enriched_units
SELECT b._row, b.codigo_projeto, b.cnpj, p.unidade_embrapii, p.dc AS data_contrato, p.dt AS data_termino,
       p.valor_embrapii,
       p.valor_embrapii + p.valor_empresa + p.valor_unidade_embrapii + p.valor_sebrae AS valor_total,
       coalesce(eu.tipo_ict, 'Privada') AS tipo_ict, coalesce(f.n, 0) AS pedidos_pi,
       ec.empresa AS emp_empresa, ec.municipio AS emp_municipio,
       ec.cod_municipio_gaia AS emp_cod_municipio_gaia, ec.cnae_subclasse AS emp_cnae_subclasse,
       ec.nome_subclasse AS emp_nome_subclasse,
       eu.cod_ibge AS ict_cod_ibge, eu.nome AS ict_nome, eu.cod_uf AS ict_cod_uf,
       p.titulo_publico, p.area_aplicacao, p.tecnologia_habilitadora, p.missoes_cndi,
       p.valor_empresa, p.valor_unidade_embrapii, p.valor_sebrae
FROM projetos_empresas b
JOIN (
  SELECT *,
    CASE WHEN regexp_full_match(data_contrato, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(data_contrato, '%d/%m/%Y') AS DATE) END AS dc,
    CASE WHEN regexp_full_match(data_termino, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(data_termino, '%d/%m/%Y') AS DATE) END AS dt
  FROM portfolio
) p ON b.codigo_projeto = p.codigo_projeto
LEFT JOIN enriched_companies ec ON b.cnpj = ec.cnpj
LEFT JOIN enriched_units eu ON p.unidade_embrapii = eu.unidade_embrapii
LEFT JOIN (
  SELECT codigo_projeto, count(*) AS n FROM pedidos_pi
  WHERE data_pedido <= TIMESTAMP '2024-09-30 00:00:00' GROUP BY codigo_projeto
) f ON f.codigo_projeto = p.codigo_projeto
WHERE p.dc <= DATE '2024-09-30'

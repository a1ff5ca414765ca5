-- Assumed keys held by two or more rows: occurrences and distinct whole rows.
-- depends:
SELECT 'portfolio' AS table_name, codigo_projeto AS key_value, count(*) AS occurrences,
       count(DISTINCT (codigo_projeto, unidade_embrapii, titulo_publico, data_contrato, data_termino, area_aplicacao,
                       tecnologia_habilitadora, missoes_cndi, valor_embrapii, valor_empresa, valor_unidade_embrapii,
                       valor_sebrae)) AS versions
FROM portfolio GROUP BY codigo_projeto HAVING count(*) >= 2
UNION ALL
SELECT 'informacoes_empresas', cnpj, count(*),
       count(DISTINCT (cnpj, empresa, municipio, uf, porte, cnae_subclasse))
FROM informacoes_empresas GROUP BY cnpj HAVING count(*) >= 2
UNION ALL
SELECT 'info_unidades_embrapii', unidade_embrapii, count(*),
       count(DISTINCT (unidade_embrapii, municipio, uf, tipo_instituicao))
FROM info_unidades_embrapii GROUP BY unidade_embrapii HAVING count(*) >= 2

-- One row per project of the fact: firsts in _row order (ties: least value), aligned '; ' lists.
-- depends: enriched_companies enriched_units project_facts
SELECT '202409' AS dt_ref, DATE '2024-11-05' AS dt_geracao,
  (list(ict_cod_ibge ORDER BY _row, ict_cod_ibge) FILTER (WHERE ict_cod_ibge IS NOT NULL))[1] AS cod_ibge,
  (list(ict_nome ORDER BY _row, ict_nome) FILTER (WHERE ict_nome IS NOT NULL))[1] AS nome,
  (list(ict_cod_uf ORDER BY _row, ict_cod_uf) FILTER (WHERE ict_cod_uf IS NOT NULL))[1] AS uf,
  codigo_projeto AS embrapii_01_cod_projeto,
  (list(unidade_embrapii ORDER BY _row, unidade_embrapii) FILTER (WHERE unidade_embrapii IS NOT NULL))[1] AS embrapii_02_nome_ict,
  (list(tipo_ict ORDER BY _row, tipo_ict) FILTER (WHERE tipo_ict IS NOT NULL))[1] AS embrapii_03_tipo_ict,
  nullif(string_agg(coalesce(emp_cod_municipio_gaia, 'nan'), '; ' ORDER BY _row, emp_cod_municipio_gaia NULLS FIRST, emp_municipio NULLS FIRST, emp_empresa NULLS FIRST, emp_cnae_subclasse NULLS FIRST, emp_nome_subclasse NULLS FIRST), 'nan') AS embrapii_04_cod_ibge_empresa,
  nullif(string_agg(coalesce(emp_municipio, 'nan'), '; ' ORDER BY _row, emp_cod_municipio_gaia NULLS FIRST, emp_municipio NULLS FIRST, emp_empresa NULLS FIRST, emp_cnae_subclasse NULLS FIRST, emp_nome_subclasse NULLS FIRST), 'nan') AS embrapii_05_nome_municipio_empresa,
  nullif(string_agg(coalesce(emp_empresa, 'nan'), '; ' ORDER BY _row, emp_cod_municipio_gaia NULLS FIRST, emp_municipio NULLS FIRST, emp_empresa NULLS FIRST, emp_cnae_subclasse NULLS FIRST, emp_nome_subclasse NULLS FIRST), 'nan') AS embrapii_06_nome_empresa,
  nullif(string_agg(coalesce(emp_cnae_subclasse, 'nan'), '; ' ORDER BY _row, emp_cod_municipio_gaia NULLS FIRST, emp_municipio NULLS FIRST, emp_empresa NULLS FIRST, emp_cnae_subclasse NULLS FIRST, emp_nome_subclasse NULLS FIRST), 'nan') AS embrapii_07_cnae_empresa,
  nullif(string_agg(coalesce(emp_nome_subclasse, 'nan'), '; ' ORDER BY _row, emp_cod_municipio_gaia NULLS FIRST, emp_municipio NULLS FIRST, emp_empresa NULLS FIRST, emp_cnae_subclasse NULLS FIRST, emp_nome_subclasse NULLS FIRST), 'nan') AS embrapii_08_nome_cnae_empresa,
  (list(titulo_publico ORDER BY _row, titulo_publico) FILTER (WHERE titulo_publico IS NOT NULL))[1] AS embrapii_09_titulo_projeto,
  (list(data_contrato ORDER BY _row, data_contrato) FILTER (WHERE data_contrato IS NOT NULL))[1] AS embrapii_10_dt_contrato,
  (list(data_termino ORDER BY _row, data_termino) FILTER (WHERE data_termino IS NOT NULL))[1] AS embrapii_11_dt_final,
  (list(area_aplicacao ORDER BY _row, area_aplicacao) FILTER (WHERE area_aplicacao IS NOT NULL))[1] AS embrapii_12_area_aplicacao,
  (list(tecnologia_habilitadora ORDER BY _row, tecnologia_habilitadora) FILTER (WHERE tecnologia_habilitadora IS NOT NULL))[1] AS embrapii_13_tecnologia_habilitadora,
  (list(missoes_cndi ORDER BY _row, missoes_cndi) FILTER (WHERE missoes_cndi IS NOT NULL))[1] AS embrapii_14_missao_cndi,
  (list(valor_total ORDER BY _row, valor_total) FILTER (WHERE valor_total IS NOT NULL))[1] AS embrapii_15_val_total,
  (list(valor_embrapii ORDER BY _row, valor_embrapii) FILTER (WHERE valor_embrapii IS NOT NULL))[1] AS embrapii_16_val_aporte_embrapii,
  (list(pedidos_pi ORDER BY _row, pedidos_pi) FILTER (WHERE pedidos_pi IS NOT NULL))[1] AS embrapii_17_pedidos_pi
FROM project_facts
GROUP BY codigo_projeto

-- One row per fact row (list item) of each reported project times each registry row of its tax id.
-- depends: enriched_companies enriched_units project_facts project_report
WITH rows_ AS (
  SELECT r.*, f.cnpj AS item, ec.cnpj AS reg_cnpj, ec.empresa AS reg_empresa, ec.cnae_subclasse AS reg_cnae,
         ec.nome_subclasse AS reg_nome_cnae, ec.cod_municipio_gaia AS reg_cod_ibge, ec.municipio AS reg_nome,
         ec.cod_uf AS reg_uf
  FROM project_report r
  JOIN project_facts f ON f.codigo_projeto = r.embrapii_01_cod_projeto
  LEFT JOIN enriched_companies ec ON ec.cnpj = f.cnpj
)
SELECT dt_ref, dt_geracao, reg_cod_ibge AS cod_ibge, reg_nome AS nome, reg_uf AS uf,
  reg_cnpj AS embrapii_emp_01_cnpj_empresa, reg_empresa AS embrapii_emp_02_nome_empresa,
  reg_cnae AS embrapii_emp_03_cnae_empresa, reg_nome_cnae AS embrapii_emp_04_nome_cnae_empresa,
  CASE WHEN item IS NOT NULL THEN count(*) OVER (PARTITION BY item) END AS embrapii_emp_05_num_proj_empresa,
  embrapii_01_cod_projeto AS embrapii_emp_06_cod_proj, uf_ict AS embrapii_emp_07_uf_ict,
  cod_ibge_ict AS embrapii_emp_08_cod_ibge_ict, nome_ict_mun AS embrapii_emp_09_nome_municipio_ict,
  embrapii_02_nome_ict AS embrapii_emp_10_nome_ict, embrapii_03_tipo_ict AS embrapii_emp_11_tipo_ict,
  CASE WHEN count(*) OVER (PARTITION BY embrapii_01_cod_projeto) > 1 THEN 'Sim' ELSE 'Não' END AS embrapii_emp_12_cooperativo,
  count(*) OVER (PARTITION BY embrapii_01_cod_projeto) AS embrapii_emp_13_num_empresas_projeto,
  embrapii_09_titulo_projeto AS embrapii_emp_14_titulo_projeto, embrapii_10_dt_contrato AS embrapii_emp_15_dt_contrato,
  embrapii_11_dt_final AS embrapii_emp_16_dt_final, embrapii_12_area_aplicacao AS embrapii_emp_17_area_aplicacao,
  embrapii_13_tecnologia_habilitadora AS embrapii_emp_18_tecnologia_habilitadora,
  embrapii_14_missao_cndi AS embrapii_emp_19_missao_cndi, embrapii_15_val_total AS embrapii_emp_20_val_total,
  embrapii_16_val_aporte_embrapii AS embrapii_emp_21_val_aporte_embrapii, embrapii_17_pedidos_pi AS embrapii_emp_22_pedidos_pi
FROM (SELECT *, uf AS uf_ict, cod_ibge AS cod_ibge_ict, nome AS nome_ict_mun FROM rows_)

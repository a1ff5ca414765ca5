-- Per non-null unit of the project report: ten measures, cumulative to 2024-09-30 and for the quarter.
-- depends: enriched_companies enriched_units project_facts project_report
WITH r AS (SELECT * FROM project_report WHERE embrapii_02_nome_ict IS NOT NULL),
u AS (
  SELECT embrapii_02_nome_ict AS unit,
    (list(dt_ref ORDER BY embrapii_01_cod_projeto) FILTER (WHERE dt_ref IS NOT NULL))[1] AS dt_ref,
    (list(dt_geracao ORDER BY embrapii_01_cod_projeto) FILTER (WHERE dt_geracao IS NOT NULL))[1] AS dt_geracao,
    (list(cod_ibge ORDER BY embrapii_01_cod_projeto) FILTER (WHERE cod_ibge IS NOT NULL))[1] AS cod_ibge,
    (list(nome ORDER BY embrapii_01_cod_projeto) FILTER (WHERE nome IS NOT NULL))[1] AS nome,
    (list(uf ORDER BY embrapii_01_cod_projeto) FILTER (WHERE uf IS NOT NULL))[1] AS uf,
    (list(embrapii_03_tipo_ict ORDER BY embrapii_01_cod_projeto) FILTER (WHERE embrapii_03_tipo_ict IS NOT NULL))[1] AS tipo,
    count(*) AS p_acum,
    count(*) FILTER (WHERE embrapii_10_dt_contrato >= DATE '2024-07-01') AS p_trim,
    coalesce(sum(embrapii_15_val_total), 0) AS v_acum,
    coalesce(sum(embrapii_15_val_total) FILTER (WHERE embrapii_10_dt_contrato >= DATE '2024-07-01'), 0) AS v_trim,
    coalesce(sum(embrapii_16_val_aporte_embrapii), 0) AS e_acum,
    coalesce(sum(embrapii_16_val_aporte_embrapii) FILTER (WHERE embrapii_10_dt_contrato >= DATE '2024-07-01'), 0) AS e_trim
  FROM r GROUP BY embrapii_02_nome_ict
),
c AS (
  SELECT r.embrapii_02_nome_ict AS unit, count(DISTINCT f.cnpj) AS c_acum,
         count(DISTINCT f.cnpj) FILTER (WHERE r.embrapii_10_dt_contrato >= DATE '2024-07-01') AS c_trim
  FROM r JOIN project_facts f ON f.codigo_projeto = r.embrapii_01_cod_projeto
  GROUP BY r.embrapii_02_nome_ict
),
p AS (
  SELECT unidade_embrapii AS unit, count(*) AS f_acum,
         count(*) FILTER (WHERE data_pedido >= TIMESTAMP '2024-07-01 00:00:00') AS f_trim
  FROM pedidos_pi WHERE data_pedido <= TIMESTAMP '2024-09-30 00:00:00' GROUP BY unidade_embrapii
)
SELECT u.dt_ref, u.dt_geracao, u.cod_ibge, u.nome, u.uf, u.unit AS ind_embrapii_01_nome_ict,
  u.tipo AS ind_embrapii_02_tipo_ict, u.p_acum AS ind_embrapii_03_proj_contrat_acum,
  u.p_trim AS ind_embrapii_04_proj_contrat_trim, u.v_acum AS ind_embrapii_05_valor_proj_acum,
  u.v_trim AS ind_embrapii_06_valor_proj_trim, u.e_acum AS ind_embrapii_07_valor_emb_acum,
  u.e_trim AS ind_embrapii_08_valor_emb_trim, coalesce(c.c_acum, 0) AS ind_embrapii_09_emp_contrat_acum,
  coalesce(c.c_trim, 0) AS ind_embrapii_10_emp_contrat_trim, coalesce(p.f_acum, 0) AS ind_embrapii_11_prop_intelec_acum,
  coalesce(p.f_trim, 0) AS ind_embrapii_12_prop_intelec_trim
FROM u LEFT JOIN c ON c.unit = u.unit LEFT JOIN p ON p.unit = u.unit

-- Per tax id of the fact: distinct projects and units, first and last contract, value of distinct projects.
-- depends: enriched_companies enriched_units project_facts project_report
WITH f AS (SELECT * FROM project_facts WHERE cnpj IS NOT NULL),
v AS (SELECT DISTINCT f.cnpj, f.codigo_projeto, r.embrapii_15_val_total AS v
      FROM f JOIN project_report r ON r.embrapii_01_cod_projeto = f.codigo_projeto)
SELECT a.cnpj, a.projects, a.units, a.first_contract, a.last_contract, b.value,
       a.cnpj IN (SELECT cnpj FROM informacoes_empresas) AS registered
FROM (SELECT cnpj, count(DISTINCT codigo_projeto) AS projects, count(DISTINCT unidade_embrapii) AS units,
             min(data_contrato) AS first_contract, max(data_contrato) AS last_contract FROM f GROUP BY cnpj) a
JOIN (SELECT cnpj, coalesce(sum(v), 0) AS value FROM v GROUP BY cnpj) b ON a.cnpj = b.cnpj

-- Per unit with quarter fact rows: distinct quarter companies, first-time ones and returning ones.
-- depends: enriched_companies enriched_units project_facts
WITH t AS (SELECT * FROM project_facts WHERE unidade_embrapii IS NOT NULL AND cnpj IS NOT NULL),
first AS (SELECT cnpj, min(data_contrato) AS first FROM t GROUP BY cnpj),
q AS (SELECT DISTINCT unidade_embrapii AS unit, cnpj FROM t WHERE data_contrato >= DATE '2024-07-01')
SELECT unit, count(*) AS quarter_companies, count(*) FILTER (WHERE first >= DATE '2024-07-01') AS new,
       count(*) FILTER (WHERE first < DATE '2024-07-01') AS returning
FROM q JOIN first USING (cnpj) GROUP BY unit

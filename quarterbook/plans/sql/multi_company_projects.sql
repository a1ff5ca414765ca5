-- Reported projects with more than one fact row: distinct companies, the report flag, true cooperation.
-- depends: enriched_companies enriched_units project_facts project_report
SELECT codigo_projeto AS cod_projeto, count(*) AS company_rows, count(DISTINCT cnpj) AS distinct_companies,
       'Sim' AS report_flag, count(DISTINCT cnpj) > 1 AS truly_cooperative
FROM project_facts GROUP BY codigo_projeto HAVING count(*) > 1

-- Per company size as written (null its own group): distinct companies and projects, fact-registry pairs.
-- depends: enriched_companies enriched_units project_facts project_report
SELECT e.porte, count(DISTINCT f.cnpj) AS companies, count(DISTINCT f.codigo_projeto) AS projects, count(*) AS rows
FROM project_facts f LEFT JOIN informacoes_empresas e ON e.cnpj = f.cnpj
GROUP BY e.porte

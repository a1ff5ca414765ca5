-- Per reported project: company-report rows, tax-id list items and null items.
-- depends: enriched_companies enriched_units project_facts project_report company_report
SELECT f.codigo_projeto AS cod_projeto, c.n AS report_rows, count(*) AS list_items,
       count(*) FILTER (WHERE f.cnpj IS NULL) AS null_ids
FROM project_facts f
JOIN (SELECT embrapii_emp_06_cod_proj AS code, count(*) AS n FROM company_report GROUP BY 1) c ON c.code = f.codigo_projeto
GROUP BY f.codigo_projeto, c.n

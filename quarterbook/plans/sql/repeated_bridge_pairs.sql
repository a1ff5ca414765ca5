-- (project, tax id) pairs, null tax id a value, in two or more bridge rows.
-- depends:
SELECT codigo_projeto, cnpj, count(*) AS occurrences, min(_row) AS first_row, max(_row) AS last_row
FROM projetos_empresas GROUP BY codigo_projeto, cnpj HAVING count(*) >= 2

-- Unit state code against company state code (null a value): rows, distinct projects and companies.
-- depends: enriched_companies enriched_units project_facts project_report company_report
SELECT embrapii_emp_07_uf_ict AS unit_uf, uf AS company_uf, count(*) AS rows,
       count(DISTINCT embrapii_emp_06_cod_proj) AS projects, count(DISTINCT embrapii_emp_01_cnpj_empresa) AS companies
FROM company_report GROUP BY 1, 2

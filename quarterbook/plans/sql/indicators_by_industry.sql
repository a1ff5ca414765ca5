-- Per industry code in the company report: name, distinct projects and companies, value of distinct projects.
-- depends: enriched_companies enriched_units project_facts project_report company_report
WITH r AS (SELECT * FROM company_report WHERE embrapii_emp_03_cnae_empresa IS NOT NULL),
pp AS (SELECT DISTINCT embrapii_emp_03_cnae_empresa AS cnae, embrapii_emp_06_cod_proj AS proj, embrapii_emp_20_val_total AS v FROM r)
SELECT a.cnae, a.nome_cnae, a.projects, a.companies, b.value
FROM (SELECT embrapii_emp_03_cnae_empresa AS cnae, max(embrapii_emp_04_nome_cnae_empresa) AS nome_cnae,
             count(DISTINCT embrapii_emp_06_cod_proj) AS projects, count(DISTINCT embrapii_emp_01_cnpj_empresa) AS companies
      FROM r GROUP BY 1) a
JOIN (SELECT cnae, coalesce(sum(v), 0) AS value FROM pp GROUP BY cnae) b ON a.cnae = b.cnae

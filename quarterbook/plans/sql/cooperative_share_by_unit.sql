-- Per unit in the company report: distinct projects, those flagged cooperative, and the share.
-- depends: enriched_companies enriched_units project_facts project_report company_report
SELECT embrapii_emp_10_nome_ict AS unit, count(DISTINCT embrapii_emp_06_cod_proj) AS projects,
       count(DISTINCT embrapii_emp_06_cod_proj) FILTER (WHERE embrapii_emp_12_cooperativo = 'Sim') AS cooperative,
       (count(DISTINCT embrapii_emp_06_cod_proj) FILTER (WHERE embrapii_emp_12_cooperativo = 'Sim'))::DOUBLE
         / count(DISTINCT embrapii_emp_06_cod_proj) AS share
FROM company_report WHERE embrapii_emp_10_nome_ict IS NOT NULL GROUP BY 1

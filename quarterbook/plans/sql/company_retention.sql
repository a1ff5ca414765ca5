-- Companies by year of first contract, and those contracting in each year up to 2024.
-- depends: enriched_companies enriched_units project_facts
WITH contracts AS (
  SELECT DISTINCT cnpj, CAST(year(data_contrato) AS INT) AS year FROM project_facts WHERE cnpj IS NOT NULL
), firsts AS (SELECT cnpj, min(year) AS cohort FROM contracts GROUP BY cnpj),
sizes AS (SELECT cohort, count(*) AS companies FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, companies, CAST(unnest(generate_series(cohort, 2024)) AS INT) AS year FROM sizes),
active AS (SELECT f.cohort, c.year, count(*) AS active FROM firsts f JOIN contracts c USING (cnpj) GROUP BY ALL)
SELECT g.cohort, g.year, g.companies, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.companies AS retention
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND a.year = g.year

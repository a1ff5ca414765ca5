-- Per unit state code (null its own group): projects, value and distinct companies, cumulative and quarter.
-- depends: enriched_companies enriched_units project_facts project_report report_tax_ids
WITH p AS (
  SELECT uf, count(*) AS projects, count(*) FILTER (WHERE embrapii_10_dt_contrato >= DATE '2024-07-01') AS projects_quarter,
         coalesce(sum(embrapii_15_val_total), 0) AS value,
         coalesce(sum(embrapii_15_val_total) FILTER (WHERE embrapii_10_dt_contrato >= DATE '2024-07-01'), 0) AS value_quarter
  FROM project_report GROUP BY uf),
c AS (
  SELECT uf, count(DISTINCT cnpj) AS companies, count(DISTINCT cnpj) FILTER (WHERE dc >= DATE '2024-07-01') AS companies_quarter
  FROM report_tax_ids GROUP BY uf)
SELECT p.uf, projects, projects_quarter, value, value_quarter, coalesce(companies, 0) AS companies,
       coalesce(companies_quarter, 0) AS companies_quarter
FROM p LEFT JOIN c ON p.uf IS NOT DISTINCT FROM c.uf

-- Projects, total and funder value per mission (exact text, null its own group), cumulative and quarter.
-- depends: enriched_companies enriched_units project_facts project_report
SELECT embrapii_14_missao_cndi AS mission, count(*) AS projects,
  count(*) FILTER (WHERE embrapii_10_dt_contrato >= DATE '2024-07-01') AS projects_quarter,
  coalesce(sum(embrapii_15_val_total), 0) AS value,
  coalesce(sum(embrapii_15_val_total) FILTER (WHERE embrapii_10_dt_contrato >= DATE '2024-07-01'), 0) AS value_quarter,
  coalesce(sum(embrapii_16_val_aporte_embrapii), 0) AS funder,
  coalesce(sum(embrapii_16_val_aporte_embrapii) FILTER (WHERE embrapii_10_dt_contrato >= DATE '2024-07-01'), 0) AS funder_quarter
FROM project_report GROUP BY embrapii_14_missao_cndi

-- Per unit: projects active at 2024-09-30 (no end or ending on/after it), ended ones, mean duration.
-- depends: enriched_companies enriched_units project_facts project_report
SELECT embrapii_02_nome_ict AS unit,
  count(*) FILTER (WHERE embrapii_11_dt_final IS NULL OR embrapii_11_dt_final >= DATE '2024-09-30') AS active,
  count(*) FILTER (WHERE NOT (embrapii_11_dt_final IS NULL OR embrapii_11_dt_final >= DATE '2024-09-30')) AS ended,
  avg(date_diff('day', embrapii_10_dt_contrato, embrapii_11_dt_final))::DOUBLE AS mean_duration_days
FROM project_report WHERE embrapii_02_nome_ict IS NOT NULL GROUP BY 1

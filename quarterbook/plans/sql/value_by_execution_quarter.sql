-- Per unit and calendar quarter: projects running in it and the money that falls due, by days in whole cents.
-- depends: enriched_companies enriched_units project_facts project_report
WITH terms AS (
  SELECT embrapii_02_nome_ict AS unit, embrapii_10_dt_contrato AS b, embrapii_11_dt_final AS e,
    date_diff('day', embrapii_10_dt_contrato, embrapii_11_dt_final) + 1 AS n,
    (embrapii_15_val_total * 100)::HUGEINT AS v, (embrapii_16_val_aporte_embrapii * 100)::HUGEINT AS f
  FROM project_report
), quarters AS (
  SELECT unit, n, v, f, b, year(d) || 'Q' || quarter(d) AS quarter,
    date_diff('day', b, min(d)) AS k0, date_diff('day', b, max(d)) + 1 AS k1, rn
  FROM (SELECT t.*, d.d FROM (SELECT *, row_number() OVER () AS rn FROM terms WHERE e >= b) t,
        LATERAL (SELECT unnest(generate_series(t.b::TIMESTAMP, t.e::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d) d)
  GROUP BY unit, n, v, f, b, quarter, rn
), shares AS (
  SELECT unit, quarter, v * k1 // n - v * k0 // n AS v, f * k1 // n - f * k0 // n AS f FROM quarters
  UNION ALL
  SELECT unit, NULL, v, f FROM terms WHERE e IS NULL OR e < b
)
SELECT unit, quarter, count(*) AS projects, (coalesce(sum(v), 0)::DECIMAL(38,2) / 100)::DECIMAL(31,2) AS value,
  (coalesce(sum(f), 0)::DECIMAL(38,2) / 100)::DECIMAL(28,2) AS funder
FROM shares GROUP BY 1, 2

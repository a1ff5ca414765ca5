-- Per unit of the unit report: filings via its projects, filings credited directly, difference.
-- depends: enriched_companies enriched_units project_facts project_report unit_indicators
SELECT u.ind_embrapii_01_nome_ict AS unit, coalesce(p.n, 0) AS by_project, u.ind_embrapii_11_prop_intelec_acum AS by_unit,
       coalesce(p.n, 0) - u.ind_embrapii_11_prop_intelec_acum AS difference
FROM unit_indicators u LEFT JOIN (
  SELECT embrapii_02_nome_ict AS unit, sum(embrapii_17_pedidos_pi) AS n FROM project_report GROUP BY 1
) p ON p.unit = u.ind_embrapii_01_nome_ict

-- Per calendar quarter from the first to the last contract: projects, value, first-time companies, running count.
-- depends: enriched_companies enriched_units project_facts_all
WITH r AS (
  SELECT codigo_projeto,
    (list(data_contrato ORDER BY _row, data_contrato) FILTER (WHERE data_contrato IS NOT NULL))[1] AS dc,
    (list(valor_total ORDER BY _row, valor_total) FILTER (WHERE valor_total IS NOT NULL))[1] AS v
  FROM project_facts_all GROUP BY codigo_projeto),
rq AS (SELECT *, year(dc) * 4 + quarter(dc) - 1 AS q FROM r),
firsts AS (SELECT f.cnpj, min(rq.q) AS q FROM project_facts_all f JOIN rq USING (codigo_projeto)
           WHERE f.cnpj IS NOT NULL GROUP BY f.cnpj),
grid AS (SELECT unnest(range((SELECT min(q) FROM rq), (SELECT max(q) FROM rq) + 1)) AS q),
agg AS (SELECT q, count(*) AS projects, coalesce(sum(v), 0) AS value FROM rq GROUP BY q),
nc AS (SELECT q, count(*) AS n FROM firsts GROUP BY q)
SELECT (g.q // 4) || 'Q' || (g.q % 4 + 1) AS quarter, coalesce(a.projects, 0) AS projects,
       coalesce(a.value, 0) AS value, coalesce(nc.n, 0) AS new_companies,
       sum(coalesce(a.projects, 0)) OVER (ORDER BY g.q) AS projects_to_date
FROM grid g LEFT JOIN agg a ON a.q = g.q LEFT JOIN nc ON nc.q = g.q

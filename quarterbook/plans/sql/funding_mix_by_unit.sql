-- Per unit: the four funding sources (first non-null per project in _row order) summed, and leverage.
-- depends: enriched_companies enriched_units project_facts project_report
WITH p AS (
  SELECT codigo_projeto,
    (list(unidade_embrapii ORDER BY _row, unidade_embrapii) FILTER (WHERE unidade_embrapii IS NOT NULL))[1] AS unit,
    (list(valor_embrapii ORDER BY _row, valor_embrapii) FILTER (WHERE valor_embrapii IS NOT NULL))[1] AS a,
    (list(valor_empresa ORDER BY _row, valor_empresa) FILTER (WHERE valor_empresa IS NOT NULL))[1] AS b,
    (list(valor_unidade_embrapii ORDER BY _row, valor_unidade_embrapii) FILTER (WHERE valor_unidade_embrapii IS NOT NULL))[1] AS c,
    (list(valor_sebrae ORDER BY _row, valor_sebrae) FILTER (WHERE valor_sebrae IS NOT NULL))[1] AS d
  FROM project_facts GROUP BY codigo_projeto)
SELECT unit, coalesce(sum(a), 0) AS funder, coalesce(sum(b), 0) AS company, coalesce(sum(c), 0) AS unit_share,
       coalesce(sum(d), 0) AS sebrae,
       CASE WHEN coalesce(sum(a), 0) <> 0 THEN coalesce(sum(b), 0)::DOUBLE / coalesce(sum(a), 0)::DOUBLE END AS leverage
FROM p WHERE unit IS NOT NULL GROUP BY unit

-- Project amounts split in whole cents among the project's distinct tax ids, summed per tax id.
-- depends: enriched_companies enriched_units project_facts project_report
WITH ids AS (
  SELECT codigo_projeto, cnpj, row_number() OVER (PARTITION BY codigo_projeto ORDER BY cnpj) - 1 AS pos,
         count(*) OVER (PARTITION BY codigo_projeto) AS n
  FROM (SELECT DISTINCT codigo_projeto, cnpj FROM project_facts WHERE cnpj IS NOT NULL)
), shares AS (
  SELECT i.cnpj, coalesce(i.n, 1) AS n, coalesce(i.pos, 0) AS pos,
         CAST(r.embrapii_15_val_total * 100 AS HUGEINT) AS v,
         CAST(r.embrapii_16_val_aporte_embrapii * 100 AS HUGEINT) AS f
  FROM project_report r LEFT JOIN ids i ON i.codigo_projeto = r.embrapii_01_cod_projeto
)
SELECT cnpj, count(*) AS projects,
       CAST(coalesce(sum(sign(v) * (abs(v) // n + CAST(pos < abs(v) % n AS INT))), 0) AS DECIMAL(31,0)) * 0.01 AS value,
       CAST(coalesce(sum(sign(f) * (abs(f) // n + CAST(pos < abs(f) % n AS INT))), 0) AS DECIMAL(28,0)) * 0.01 AS funder
FROM shares GROUP BY cnpj

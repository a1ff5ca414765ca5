-- Per source, unit and first quarter its rows can change: arriving rows and quarters to rebuild.
WITH quarters AS (
  SELECT strftime(d, '%Y%m') AS dt_ref, last_day(d) AS ends, row_number() OVER (ORDER BY d) AS i
  FROM (SELECT unnest(generate_series(DATE '2012-03-01', DATE '2025-06-01', INTERVAL 3 MONTH)) AS d)
), contracts AS (
  SELECT DISTINCT codigo_projeto, unidade_embrapii,
         CASE WHEN regexp_full_match(data_contrato, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data_contrato, '%d/%m/%Y') AS DATE) END AS dc
  FROM portfolio
), scopes AS (
  SELECT 'pedidos_pi' AS source, unidade_embrapii AS unit,
         (SELECT min(i) FROM quarters WHERE CAST(ends AS TIMESTAMP) >= f.data_pedido) AS i
  FROM pedidos_pi f
  UNION ALL
  SELECT 'projetos_empresas', c.unidade_embrapii, c.i
  FROM projetos_empresas b
  JOIN (SELECT DISTINCT codigo_projeto, unidade_embrapii,
               (SELECT min(i) FROM quarters WHERE ends >= dc) AS i FROM contracts) c USING (codigo_projeto)
)
SELECT s.source, s.unit, q.dt_ref AS first_dt_ref, count(*) AS arrivals, CAST(55 - s.i AS INT) AS quarters
FROM scopes s JOIN quarters q USING (i)
WHERE s.unit IS NOT NULL
GROUP BY s.source, s.unit, q.dt_ref, s.i

-- Filings per non-null project code dated at or before 2024-09-30 00:00, and from 2024-07-01.
-- depends:
SELECT codigo_projeto, count(*) AS filings, count(*) FILTER (WHERE data_pedido >= TIMESTAMP '2024-07-01') AS in_quarter
FROM pedidos_pi WHERE codigo_projeto IS NOT NULL AND data_pedido <= TIMESTAMP '2024-09-30 00:00:00'
GROUP BY codigo_projeto

-- Filings per non-null crediting unit dated at or before 2024-09-30 00:00, and from 2024-07-01.
-- depends:
SELECT unidade_embrapii, count(*) AS cumulative, count(*) FILTER (WHERE data_pedido >= TIMESTAMP '2024-07-01') AS quarter
FROM pedidos_pi WHERE unidade_embrapii IS NOT NULL AND data_pedido <= TIMESTAMP '2024-09-30 00:00:00'
GROUP BY unidade_embrapii

-- Unit-quarters of data_pedido with filings recorded after that quarter's generation day.
-- depends:
WITH f AS (
  SELECT unidade_embrapii, year(data_pedido) || 'Q' || quarter(data_pedido) AS quarter,
         data_registro > CAST(date_trunc('quarter', data_pedido) + INTERVAL 4 MONTH + INTERVAL 4 DAY AS TIMESTAMP) AS late
  FROM pedidos_pi WHERE data_pedido IS NOT NULL)
SELECT unidade_embrapii, quarter, count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE NOT late) AS on_time
FROM f GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0

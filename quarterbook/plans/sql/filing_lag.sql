-- Per project with a parsed contract date and a dated filing: first filing, lag in days, filings.
-- depends:
WITH c AS (
  SELECT codigo_projeto, min(CAST(try_strptime(data_contrato, '%d/%m/%Y') AS DATE)) AS data_contrato
  FROM portfolio WHERE regexp_full_match(data_contrato, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(data_contrato, '%d/%m/%Y') IS NOT NULL
  GROUP BY codigo_projeto),
f AS (SELECT codigo_projeto, min(data_pedido) AS first_filing, count(*) AS filings FROM pedidos_pi
      WHERE data_pedido IS NOT NULL GROUP BY codigo_projeto)
SELECT c.codigo_projeto, c.data_contrato, f.first_filing,
       CAST(date_diff('day', c.data_contrato, CAST(f.first_filing AS DATE)) AS INTEGER) AS lag_days, f.filings
FROM c JOIN f ON f.codigo_projeto = c.codigo_projeto

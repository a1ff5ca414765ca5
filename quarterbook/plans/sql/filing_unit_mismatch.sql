-- Filings whose crediting unit differs (nulls as values) from a unit the portfolio gives their project.
-- depends:
SELECT f.codigo_projeto, p.unidade_embrapii AS project_unit, f.unidade_embrapii AS filing_unit, count(*) AS filings
FROM pedidos_pi f
JOIN (SELECT DISTINCT codigo_projeto, unidade_embrapii FROM portfolio) p ON p.codigo_projeto = f.codigo_projeto
WHERE p.unidade_embrapii IS DISTINCT FROM f.unidade_embrapii
GROUP BY 1, 2, 3

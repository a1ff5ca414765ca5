-- Non-null bridge tax ids absent from the registry: bridge rows and distinct projects.
-- depends:
SELECT cnpj, count(*) AS bridge_rows, count(DISTINCT codigo_projeto) AS projects
FROM projetos_empresas b
WHERE cnpj IS NOT NULL AND NOT EXISTS (SELECT 1 FROM informacoes_empresas e WHERE e.cnpj = b.cnpj)
GROUP BY cnpj

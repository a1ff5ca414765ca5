-- Bridge rows with project codes and tax ids as the portfolio and the registry write them.
WITH codes AS (SELECT DISTINCT codigo_projeto AS v, upper(trim(codigo_projeto, ' ')) AS k FROM portfolio),
ids AS (SELECT DISTINCT cnpj AS v, nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS k
        FROM informacoes_empresas WHERE cnpj IS NOT NULL),
code_keys AS (SELECT k, count(*) AS n, min(v) AS v FROM codes GROUP BY k),
id_keys AS (SELECT k, count(*) AS n, min(v) AS v FROM ids WHERE k IS NOT NULL GROUP BY k),
matched AS (
  SELECT b._row, b.codigo_projeto, b.cnpj, ck.v AS code, ik.v AS id,
         CASE WHEN b.codigo_projeto IS NULL THEN 'missing' WHEN c.v IS NOT NULL THEN 'exact'
              WHEN ck.n = 1 THEN 'repaired' WHEN ck.n > 1 THEN 'ambiguous' ELSE 'unknown' END AS project_status,
         CASE WHEN b.cnpj IS NULL THEN 'missing' WHEN i.v IS NOT NULL THEN 'exact'
              WHEN ik.n = 1 THEN 'repaired' WHEN ik.n > 1 THEN 'ambiguous' ELSE 'unknown' END AS company_status
  FROM projetos_empresas b
  LEFT JOIN codes c ON c.v = b.codigo_projeto
  LEFT JOIN code_keys ck ON ck.k = upper(trim(b.codigo_projeto, ' '))
  LEFT JOIN ids i ON i.v = b.cnpj
  LEFT JOIN id_keys ik ON ik.k = nullif(regexp_replace(b.cnpj, '[^0-9]', '', 'g'), '')
)
SELECT _row, CASE project_status WHEN 'repaired' THEN code ELSE codigo_projeto END AS codigo_projeto,
       CASE company_status WHEN 'repaired' THEN id ELSE cnpj END AS cnpj, project_status, company_status
FROM matched

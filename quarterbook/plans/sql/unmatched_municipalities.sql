-- Normalised company/unit municipality spellings with state that match no official municipality.
-- depends: enriched_companies enriched_units
WITH o AS (SELECT upper(replace(strip_accents(no_municipio), '’', '''')) AS nome, sg_uf FROM ibge_municipios),
n AS (
  SELECT 'empresa' AS source, c.municipio, c.uf FROM enriched_companies c WHERE c.cod_municipio_gaia IS NULL
  UNION ALL
  SELECT 'unidade', u.municipio, u.uf FROM enriched_units u WHERE u.cod_ibge IS NULL)
SELECT source, municipio, uf, count(*) AS rows FROM n
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.nome = n.municipio AND o.sg_uf = n.uf)
GROUP BY source, municipio, uf

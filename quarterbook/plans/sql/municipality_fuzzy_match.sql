-- Per unmatched spelling with state: the nearest folded official name of that state within edit distance 3.
-- depends: enriched_companies enriched_units unmatched_municipalities
WITH c AS (
  SELECT u.source, u.municipio, u.uf, o.cod_municipio_gaia, o.no_municipio,
         levenshtein(trim(u.municipio), upper(replace(strip_accents(o.no_municipio), '’', ''''))) AS d
  FROM unmatched_municipalities u JOIN ibge_municipios o ON o.sg_uf = u.uf
  WHERE u.municipio IS NOT NULL AND u.uf IS NOT NULL)
SELECT source, municipio, uf, cod_municipio_gaia, no_municipio, CAST(d AS INTEGER) AS distance
FROM (SELECT *, row_number() OVER (PARTITION BY source, municipio, uf ORDER BY d, cod_municipio_gaia) AS rn FROM c)
WHERE rn = 1 AND d <= 3

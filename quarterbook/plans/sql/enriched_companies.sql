-- Company registry with municipality codes (folded name + exact state) and industry names.
-- depends:
SELECT c.cnpj, c.empresa, c.municipio, c.uf, c.porte, c.cnae_subclasse,
       o.cod_municipio_gaia, o.cod_uf, k.nome_subclasse
FROM (
  SELECT cnpj, empresa, uf, porte, cnae_subclasse,
         CASE WHEN contains(m1, 'FORTALEZA DO TABOCAO') THEN 'TABOCAO' ELSE m1 END AS municipio
  FROM (
    SELECT *, CASE WHEN contains(m0, 'MOGI-GUACU') THEN 'MOGI GUACU' ELSE m0 END AS m1
    FROM (SELECT *, upper(replace(strip_accents(coalesce(municipio, 'nan')), '’', '''')) AS m0
          FROM informacoes_empresas)
  )
) c
LEFT JOIN (
  SELECT cod_municipio_gaia, upper(replace(strip_accents(no_municipio), '’', '''')) AS nome, sg_uf, cod_uf
  FROM ibge_municipios
) o ON c.municipio = o.nome AND c.uf = o.sg_uf
LEFT JOIN cnae_ibge k ON c.cnae_subclasse = k.subclasse2

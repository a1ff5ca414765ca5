-- Research units with their municipality's codes and the private/public label.
-- depends:
SELECT u.unidade_embrapii, u.municipio, u.uf, u.tipo_instituicao,
       CASE WHEN u.tipo_instituicao IS NULL OR contains(u.tipo_instituicao, 'Privada')
                 OR contains(u.tipo_instituicao, 'Privado') THEN 'Privada' ELSE 'Pública' END AS tipo_ict,
       o.cod_municipio_gaia AS cod_ibge, o.nome, o.cod_uf
FROM (
  SELECT unidade_embrapii, uf, tipo_instituicao,
         CASE WHEN contains(m0, 'BARRA DA TIJUCA') OR contains(m0, 'BOTAFOGO') THEN 'RIO DE JANEIRO'
              ELSE m0 END AS municipio
  FROM (SELECT *, upper(replace(strip_accents(municipio), '’', '''')) AS m0 FROM info_unidades_embrapii)
) u
LEFT JOIN (
  SELECT cod_municipio_gaia, upper(replace(strip_accents(no_municipio), '’', '''')) AS nome, sg_uf, cod_uf
  FROM ibge_municipios
) o ON u.municipio = o.nome AND u.uf = o.sg_uf

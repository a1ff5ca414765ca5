-- Per matching file name in the input folders: the file of the latest folder, then the latest modified.
-- depends: file_manifest
SELECT file_name, folder, file_id, file_size, time_last_modified FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY
      CASE folder WHEN 'Documentos Compartilhados/Dados/entrada/antigos' THEN 1
                  WHEN 'Documentos Compartilhados/Dados/entrada' THEN 2 ELSE 3 END DESC,
      time_last_modified DESC, file_id DESC) AS rn
  FROM file_manifest
  WHERE folder IN ('Documentos Compartilhados/Dados/entrada/antigos', 'Documentos Compartilhados/Dados/entrada',
                   'Documentos Compartilhados/Dados/publicacao')
    AND regexp_matches(file_name, 'portfolio|projetos_empresas|informacoes_empresas|info_unidades|ibge_municipios|cnae_ibge|pedidos_pi'))
WHERE rn = 1

-- Per file_id the listing with the highest (major, minor) version, plus the lower-cased extension.
-- depends:
SELECT file_id, folder, file_name,
       CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) END AS extension,
       major_version, minor_version, file_size, time_created, time_last_modified
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY major_version DESC, minor_version DESC) AS rn
      FROM arquivos) WHERE rn = 1

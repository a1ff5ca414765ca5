-- Per folder the three most recently modified names ending in .xlsx (ties by id), renamed planilha_<rank>.xlsx.
-- depends: file_manifest
SELECT folder, CAST(rank AS INTEGER) AS rank, file_id, file_name, time_last_modified, 'planilha_' || rank || '.xlsx' AS new_name
FROM (SELECT *, row_number() OVER (PARTITION BY folder ORDER BY time_last_modified DESC, file_id) AS rank
      FROM file_manifest WHERE suffix(file_name, '.xlsx'))
WHERE rank <= 3

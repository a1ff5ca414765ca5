-- Per file: distinct versions, first/last modification, size at the least and greatest version.
-- depends:
SELECT file_id, count(DISTINCT (major_version, minor_version)) AS versions,
       min(time_last_modified) AS first_modified, max(time_last_modified) AS last_modified,
       arg_min(file_size, major_version * 1000000 + minor_version) AS first_size,
       arg_max(file_size, major_version * 1000000 + minor_version) AS last_size
FROM arquivos GROUP BY file_id

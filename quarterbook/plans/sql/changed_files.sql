-- Current files modified strictly after 2024-10-01T00:00:00Z.
-- depends: file_manifest
SELECT file_id, folder, file_name, major_version, minor_version, time_last_modified
FROM file_manifest WHERE time_last_modified > TIMESTAMPTZ '2024-10-01 00:00:00+00'

-- The current manifest as text: digits for integers, ISO-8601 UTC seconds with Z for timestamps.
-- depends: file_manifest
SELECT file_id, file_name, CAST(major_version AS VARCHAR) AS major_version, CAST(minor_version AS VARCHAR) AS minor_version,
       CAST(file_size AS VARCHAR) AS file_size,
       strftime(time_created AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS time_created,
       strftime(time_last_modified AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS time_last_modified
FROM file_manifest

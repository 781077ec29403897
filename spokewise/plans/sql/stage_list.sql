SELECT path, size_bytes, CAST(last_modified AS TIMESTAMP) AS last_modified
FROM trip_files WHERE starts_with(path, 'trips/json/')

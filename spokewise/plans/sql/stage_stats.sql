SELECT CAST(floor(sum(size_bytes) / power(1024, 3) * 10) / 10 AS DOUBLE) AS total_compressed_storage_gb,
       CAST(floor(avg(size_bytes) / power(1024, 2) * 10) / 10 AS DOUBLE) AS avg_file_size_mb,
       count(*) AS num_files
FROM trip_files WHERE starts_with(path, 'trips/json/')

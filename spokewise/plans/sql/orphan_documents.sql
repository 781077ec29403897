SELECT source_file, line_no, doc FROM trip_objects
WHERE (source_file, line_no) IN (
    SELECT (source_file, line_no) FROM enriched WHERE start_station IS NULL OR end_station IS NULL)

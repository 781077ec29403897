SELECT count(*) AS num_orphans FROM enriched WHERE start_station IS NULL OR end_station IS NULL

SELECT count(*) AS num_trips FROM enriched WHERE year(starttime) IN (2023)

SELECT CAST(hour(starttime) AS INTEGER) AS hour_of_day, coalesce(start_borough, 'Not in NY') AS borough,
       count(*) AS num_trips
FROM enriched WHERE year(starttime) IN (2023) GROUP BY ALL

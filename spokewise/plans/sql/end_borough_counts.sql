SELECT end_station, coalesce(end_borough, 'Not in NY') AS borough, count(*) AS num_trips
FROM enriched WHERE year(starttime) IN (2023)
GROUP BY ALL ORDER BY num_trips DESC, end_station NULLS LAST, borough

SELECT CAST(date_trunc('day', starttime) AS TIMESTAMP) AS start_day, count(*) AS num_trips
FROM typed_trips GROUP BY ALL ORDER BY start_day NULLS LAST

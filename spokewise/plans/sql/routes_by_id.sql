SELECT start_station_id, end_station_id, count(*) AS num_trips,
       CAST(trunc(CAST(avg(duration) AS DECIMAL(38, 9)) * 100) / 100 AS DOUBLE) AS avg_duration_mins
FROM typed_trips
WHERE year(starttime) IN (2020)
GROUP BY ALL
ORDER BY num_trips DESC, start_station_id NULLS LAST, end_station_id NULLS LAST

SELECT CAST(date_trunc('hour', starttime) AS TIMESTAMP) AS hour, count(*) AS num_trips,
       CAST(round(avg(duration)) AS BIGINT) AS avg_duration_mins,
       CAST(trunc(CAST(avg(dist_m) / 1000 AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS avg_distance_kms
FROM enriched_km
WHERE start_station = (
    SELECT start_station FROM enriched WHERE start_station IS NOT NULL
    GROUP BY start_station ORDER BY count(*) DESC, start_station LIMIT 1)
GROUP BY ALL
ORDER BY num_trips DESC, hour

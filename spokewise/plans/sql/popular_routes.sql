SELECT start_station, end_station, count(*) AS num_trips,
       CAST(round(avg(duration)) AS BIGINT) AS avg_duration_mins,
       CAST(trunc(CAST(avg(dist_m) / 1000 AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS avg_distance_kms
FROM enriched_km
WHERE year(starttime) IN (2020)
GROUP BY ALL
ORDER BY num_trips DESC, start_station NULLS LAST, end_station NULLS LAST

SELECT station_id, day, CAST(sum(leaving) AS BIGINT) AS departures, CAST(sum(arriving) AS BIGINT) AS arrivals,
       CAST(sum(arriving) - sum(leaving) AS BIGINT) AS net_flow
FROM (
    SELECT start_station_id AS station_id, CAST(starttime AS DATE) AS day, 1 AS leaving, 0 AS arriving FROM typed_trips
    UNION ALL
    SELECT end_station_id, CAST(endtime AS DATE), 0, 1 FROM typed_trips
)
WHERE station_id IS NOT NULL AND day IS NOT NULL
GROUP BY station_id, day
ORDER BY day, station_id

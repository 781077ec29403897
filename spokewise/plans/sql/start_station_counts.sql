SELECT start_station_id, count(*) AS num_trips FROM typed_trips GROUP BY ALL
ORDER BY num_trips DESC, start_station_id NULLS LAST

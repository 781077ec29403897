SELECT d.trip_date, d.num_trips, w.temp_avg_c, w.temp_avg_f, w.tot_precip_in, w.wind_speed_mph
FROM (SELECT CAST(starttime AS DATE) AS trip_date, count(*) AS num_trips
      FROM enriched WHERE year(starttime) IN (2023) GROUP BY ALL) d
LEFT JOIN weather_daily w ON d.trip_date = w.observation_date

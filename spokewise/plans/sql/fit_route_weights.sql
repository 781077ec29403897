SELECT start_station_id, end_station_id, duration, 1000.0 * n / sum(n) OVER () AS weight,
       1000.0 * sum(n) OVER (ORDER BY start_station_id, end_station_id ROWS UNBOUNDED PRECEDING)
           / sum(n) OVER () AS cum_weight
FROM (SELECT start_station_id, end_station_id,
             CAST(round(CAST(avg(duration) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS duration, count(*) AS n
      FROM typed_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)

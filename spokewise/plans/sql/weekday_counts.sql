SELECT CAST(dayofweek(starttime) AS INTEGER) AS week_day, count(*) AS num_trips FROM typed_trips GROUP BY ALL

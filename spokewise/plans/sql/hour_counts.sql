SELECT CAST(hour(starttime) AS INTEGER) AS hour_of_day, count(*) AS num_trips FROM typed_trips GROUP BY ALL

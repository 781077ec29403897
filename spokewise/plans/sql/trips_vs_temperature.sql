SELECT bucket,
       n / max(n) OVER () AS num_trips,
       CASE WHEN max(t) OVER () = 0 THEN NULL ELSE t / max(t) OVER () END AS avg_temp
FROM (
    SELECT CAST(date_trunc('week', starttime) AS TIMESTAMP) AS bucket, CAST(count(*) AS DOUBLE) AS n,
           avg(temp_avg_c) AS t
    FROM enriched WHERE year(starttime) IN (2023) GROUP BY ALL)

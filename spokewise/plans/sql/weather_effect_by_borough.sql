SELECT * FROM (
WITH per_day AS (
    SELECT CAST(starttime AS DATE) AS day, coalesce(start_borough, 'Not in NY') AS borough, count(*) AS trips
    FROM enriched GROUP BY ALL
), weather AS (
    SELECT observation_date AS day,
           CAST(floor(temp_avg_c / 5) * 5 AS BIGINT) AS temp_band_c,
           CASE WHEN tot_precip_in = 0 THEN 'dry' WHEN tot_precip_in < 0.25 THEN 'light'
                WHEN tot_precip_in IS NOT NULL THEN 'heavy' END AS precip_band
    FROM weather_daily
    WHERE observation_date BETWEEN (SELECT min(day) FROM per_day) AND (SELECT max(day) FROM per_day)
), bands AS (
    SELECT temp_band_c, precip_band, count(*) AS days FROM weather GROUP BY ALL
)
SELECT borough, w.temp_band_c, w.precip_band, any_value(days) AS days, CAST(sum(trips) AS BIGINT) AS trips,
       sum(trips) / any_value(days) AS trips_per_day
FROM per_day
JOIN weather w USING (day)
JOIN bands b ON b.temp_band_c IS NOT DISTINCT FROM w.temp_band_c AND b.precip_band IS NOT DISTINCT FROM w.precip_band
GROUP BY borough, w.temp_band_c, w.precip_band
)
ORDER BY borough NULLS LAST, temp_band_c NULLS LAST, precip_band NULLS LAST

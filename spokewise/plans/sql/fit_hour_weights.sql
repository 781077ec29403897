SELECT dow, hod, 1000.0 * n / sum(n) OVER (PARTITION BY dow) AS weight,
       1000.0 * sum(n) OVER (PARTITION BY dow ORDER BY hod ROWS UNBOUNDED PRECEDING)
           / sum(n) OVER (PARTITION BY dow) AS cum_weight
FROM (SELECT CAST(isodow(starttime) - 1 AS BIGINT) AS dow, CAST(hour(starttime) AS BIGINT) AS hod, count(*) AS n
      FROM typed_trips WHERE starttime IS NOT NULL GROUP BY 1, 2)

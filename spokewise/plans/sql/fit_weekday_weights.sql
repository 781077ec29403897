SELECT dow, 1000.0 * n / sum(n) OVER () AS weight,
       1000.0 * sum(n) OVER (ORDER BY dow ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS cum_weight
FROM (SELECT CAST(isodow(starttime) - 1 AS BIGINT) AS dow, count(*) AS n
      FROM typed_trips WHERE starttime IS NOT NULL GROUP BY 1)

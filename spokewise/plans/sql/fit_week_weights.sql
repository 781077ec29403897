SELECT wk, 1000.0 * n / sum(n) OVER () AS weight,
       1000.0 * sum(n) OVER (ORDER BY wk ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS cum_weight
FROM (SELECT CAST(date_trunc('week', starttime) AS TIMESTAMP) AS wk, count(*) AS n
      FROM typed_trips WHERE starttime IS NOT NULL GROUP BY 1)

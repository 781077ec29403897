SELECT payment_type, 1000.0 * n / sum(n) OVER () AS weight,
       1000.0 * sum(n) OVER (ORDER BY payment_type ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS cum_weight
FROM (SELECT payment AS payment_type, count(*) AS n FROM typed_trips WHERE payment IS NOT NULL GROUP BY 1)

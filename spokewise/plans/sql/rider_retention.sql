SELECT cohort_month, active_month, CAST(datediff('month', cohort_month, active_month) AS BIGINT) AS months_since,
       riders, cohort_size, riders / cohort_size AS retention
FROM (
    SELECT cohort_month, active_month, count(*) AS riders,
           CAST(sum(CASE WHEN active_month = cohort_month THEN count(*) END) OVER (PARTITION BY cohort_month) AS BIGINT)
               AS cohort_size
    FROM (
        SELECT riderid, active_month, min(active_month) OVER (PARTITION BY riderid) AS cohort_month
        FROM (SELECT DISTINCT riderid, CAST(date_trunc('month', starttime) AS DATE) AS active_month
              FROM typed_trips WHERE riderid IS NOT NULL AND starttime IS NOT NULL)
    )
    GROUP BY cohort_month, active_month
)
ORDER BY cohort_month, active_month

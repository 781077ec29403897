, seen AS (
  SELECT DISTINCT station_id, reported_at, is_renting, num_bikes_available AS bikes, num_docks_available AS docks FROM station_status
), held AS (
  SELECT *, lead(reported_at) OVER (PARTITION BY station_id ORDER BY reported_at) AS until FROM seen
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', reported_at)::TIMESTAMP, until, INTERVAL 1 DAY)) AS day
  FROM held WHERE is_renting AND until IS NOT NULL AND bikes IS NOT NULL AND docks IS NOT NULL AND (bikes <> 0 OR docks <> 0)
), parts AS (
  SELECT station_id, CAST(day AS DATE) AS status_date, bikes, docks,
         (epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(reported_at, day))) / 60e6 AS minutes
  FROM days
)
SELECT station_id, status_date, sum(minutes) AS known_minutes,
       sum(CASE WHEN bikes = 0 THEN minutes ELSE 0 END) AS empty_minutes,
       sum(CASE WHEN docks = 0 THEN minutes ELSE 0 END) AS full_minutes,
       sum(minutes * bikes / (bikes + docks)) / sum(minutes) AS mean_fill
FROM parts WHERE minutes > 0 GROUP BY station_id, status_date

SELECT country, min(date_valid_std) AS from_date, max(date_valid_std) AS to_date
FROM weather_history GROUP BY country

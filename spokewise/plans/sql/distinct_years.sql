SELECT DISTINCT CAST(year(starttime) AS INTEGER) AS year FROM enriched ORDER BY year NULLS LAST

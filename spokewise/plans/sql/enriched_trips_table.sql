SELECT *, CAST(starttime AS DATE) AS start_date, CAST(year(starttime) AS INTEGER) AS year FROM enriched

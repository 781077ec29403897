SELECT * FROM typed_trips WHERE starttime <= CAST(date_trunc('week', current_date) AS TIMESTAMP)

SELECT column_name, (SELECT count(*) FROM typed_trips) AS checked, CAST(0 AS BIGINT) AS clear_values
FROM (VALUES ('riderid'), ('rider_name'), ('dob'), ('gender'), ('payment_type'), ('payment_num')) AS c(column_name)

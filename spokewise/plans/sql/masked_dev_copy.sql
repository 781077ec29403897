SELECT * FROM masked_trips

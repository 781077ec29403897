SELECT count(*) AS num_trips FROM typed_trips

SELECT * FROM trips_stations

SELECT station_id, region_id, station_name, station_lat, station_lon, station_type, station_capacity, rental_methods
FROM station_records

SELECT station_id, nhood_name, borough_name FROM station_neighborhoods

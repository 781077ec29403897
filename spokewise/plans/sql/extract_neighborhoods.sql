SELECT nhood_name, borough_name, geometry_type, polygons FROM neighborhood_records

SELECT region_id, region_name FROM region_records

-- every start and end station id in one column, NULLs and repeats kept
SELECT start_station_id AS id FROM bike_trips UNION ALL SELECT end_station_id FROM bike_trips

-- over facts: per route id, trips each way and round trips
SELECT route_id, count(*) AS total_trips,
       count(*) FILTER (WHERE start_station_id < end_station_id) AS low_to_high,
       count(*) FILTER (WHERE start_station_id > end_station_id) AS high_to_low,
       count(*) FILTER (WHERE start_station_id = end_station_id) AS round_trips,
       round(avg(distance_km), 2) AS avg_distance_km
FROM trip_facts GROUP BY route_id

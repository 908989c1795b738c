-- over facts: every fact with its derived columns, audit times as of the run
SELECT trip_id, route_id, started_at, ended_at, duration,
       start_station_id, start_station_name, start_station_latitude, start_station_longitude,
       end_station_id, end_station_name, end_station_latitude, end_station_longitude,
       duration_minutes, hour_of_day, day_of_week, is_weekend, time_of_day, is_round_trip, distance_km,
       TIMESTAMP '2025-07-10 06:00:00' AS processed_at, TIMESTAMP '2025-07-10 06:00:00' AS added_at,
       avg_speed_kmh
FROM trip_facts

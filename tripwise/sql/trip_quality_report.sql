SELECT column_name, failures, failures = 0 AS passed FROM (
    SELECT 'started_at' AS column_name, count(*) FILTER (WHERE started_at IS NULL) AS failures FROM bike_trips
    UNION ALL SELECT 'ended_at', count(*) FILTER (WHERE ended_at IS NULL) FROM bike_trips
    UNION ALL SELECT 'duration', count(*) FILTER (WHERE duration IS NULL) FROM bike_trips
    UNION ALL SELECT 'start_station_id', count(*) FILTER (WHERE start_station_id IS NULL) FROM bike_trips
    UNION ALL SELECT 'end_station_id', count(*) FILTER (WHERE end_station_id IS NULL) FROM bike_trips)

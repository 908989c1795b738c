-- over facts: name and position of each station's latest use, the greatest of those at the same time
, uses AS (
    SELECT start_station_id AS station_id, started_at AS last_seen, start_station_name AS station_name,
           start_station_latitude AS latitude, start_station_longitude AS longitude FROM trip_facts
    UNION ALL
    SELECT end_station_id, ended_at, end_station_name, end_station_latitude, end_station_longitude FROM trip_facts
)
SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_seen DESC, station_name DESC NULLS LAST,
                                 latitude DESC, longitude DESC) AS place FROM uses)
WHERE place = 1

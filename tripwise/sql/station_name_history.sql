-- over facts: every non-null name per station with first and last use
, uses AS (
    SELECT start_station_id AS station_id, start_station_name AS station_name, started_at AS used_at FROM trip_facts
    UNION ALL
    SELECT end_station_id, end_station_name, ended_at FROM trip_facts
)
SELECT station_id, station_name, min(used_at) AS first_seen, max(used_at) AS last_seen, count(*) AS uses
FROM uses WHERE station_name IS NOT NULL GROUP BY station_id, station_name

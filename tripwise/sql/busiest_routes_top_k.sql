-- over facts: the twenty busiest route ids
, per_route AS (
    SELECT route_id, count(*) AS trips,
           min(least(start_station_id, end_station_id)) AS lo, min(greatest(start_station_id, end_station_id)) AS hi
    FROM trip_facts GROUP BY route_id
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, lo, hi) AS INTEGER) AS rank, route_id, trips
FROM per_route ORDER BY trips DESC, lo, hi LIMIT 20

-- over facts: stations at more than one exact position and the widest distance between two
, pos AS (
    SELECT DISTINCT start_station_id AS station_id, start_station_latitude AS lat, start_station_longitude AS lon FROM trip_facts
    UNION
    SELECT DISTINCT end_station_id, end_station_latitude, end_station_longitude FROM trip_facts
),
pairs AS (
    SELECT a.station_id,
           pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS h
    FROM pos a JOIN pos b USING (station_id)
)
SELECT p.station_id, c.n AS positions, max(2 * 6371 * asin(sqrt(least(h, 1.0)))) AS max_shift_km
FROM pairs p JOIN (SELECT station_id, count(*) AS n FROM pos GROUP BY 1) c USING (station_id)
WHERE c.n > 1 GROUP BY p.station_id, c.n

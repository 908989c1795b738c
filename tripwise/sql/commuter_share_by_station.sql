-- over facts: usage counts, shares and type per start station
, agg AS (
    SELECT start_station_id, count(*) AS trips,
           count(*) FILTER (WHERE NOT is_weekend AND time_of_day IN ('morning', 'evening')) AS c,
           count(*) FILTER (WHERE is_weekend OR time_of_day = 'afternoon') AS l
    FROM trip_facts GROUP BY start_station_id
)
SELECT start_station_id, trips, c AS commuter_trips, l AS leisure_trips,
       CAST((2000 * c + trips) // (2 * trips) AS DOUBLE) / 10 AS commuter_pct,
       CAST((2000 * l + trips) // (2 * trips) AS DOUBLE) / 10 AS leisure_pct,
       CASE WHEN c > l THEN 'commuter' WHEN l > c THEN 'leisure' ELSE 'mixed' END AS station_type
FROM agg

-- over facts: route groups and their trips by what most of the trips are
, groups AS (
    SELECT count(*) AS trips,
           count(*) FILTER (WHERE NOT is_weekend AND time_of_day IN ('morning', 'evening'))
             - count(*) FILTER (WHERE is_weekend OR time_of_day = 'afternoon') AS surplus
    FROM trip_facts GROUP BY route_id, start_station_id, start_station_name, end_station_id, end_station_name
)
SELECT CASE sign(surplus) WHEN 1 THEN 'commuter' WHEN -1 THEN 'leisure' ELSE 'mixed' END AS route_type,
       count(*) AS routes, CAST(sum(trips) AS BIGINT) AS trips
FROM groups GROUP BY 1

-- over facts: all seven days with trips, mean duration and usage counts
, days AS (SELECT CAST(d AS INTEGER) AS day_of_week FROM range(1, 8) r(d))
SELECT d.day_of_week, count(f.trip_id) AS trips,
       CAST((2 * sum(CAST(round(f.duration_minutes * 10) AS BIGINT)) + count(f.trip_id)) // nullif(2 * count(f.trip_id), 0) AS DOUBLE) / 10
           AS avg_duration_minutes,
       count(*) FILTER (WHERE NOT f.is_weekend AND f.time_of_day IN ('morning', 'evening')) AS commuter_trips,
       count(*) FILTER (WHERE f.is_weekend OR f.time_of_day = 'afternoon') AS leisure_trips
FROM days d LEFT JOIN trip_facts f ON f.day_of_week = d.day_of_week GROUP BY d.day_of_week

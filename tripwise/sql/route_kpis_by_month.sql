-- over facts: route volume, duration, usage and speed per start month
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month,
       route_id, start_station_id, start_station_name, end_station_id, end_station_name,
       count(*) AS total_trips,
       CAST((2 * sum(CAST(round(duration_minutes * 10) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_duration_minutes,
       count(*) FILTER (WHERE NOT is_weekend AND time_of_day IN ('morning', 'evening')) AS commuter_trips,
       count(*) FILTER (WHERE is_weekend OR time_of_day = 'afternoon') AS leisure_trips,
       CAST((2 * sum(CAST(round(avg_speed_kmh * 10) AS BIGINT)) + count(avg_speed_kmh)) // nullif(2 * count(avg_speed_kmh), 0) AS DOUBLE) / 10
           AS avg_speed_kmh
FROM trip_facts GROUP BY ALL

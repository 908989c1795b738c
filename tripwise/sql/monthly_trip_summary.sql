-- over facts: per start month volume, means, round trips, routes and trips with a speed
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS trips,
       CAST((2 * sum(CAST(round(duration_minutes * 10) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_duration_minutes,
       round(avg(distance_km), 2) AS avg_distance_km,
       count(*) FILTER (WHERE is_round_trip) AS round_trips,
       count(DISTINCT route_id) AS routes, count(avg_speed_kmh) AS speed_trips
FROM trip_facts GROUP BY 1

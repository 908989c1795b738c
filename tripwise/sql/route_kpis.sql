-- over facts: one row per route group with exact half-up means and shares
, agg AS (
    SELECT route_id, start_station_id, start_station_name, end_station_id, end_station_name,
        count(*) AS total_trips,
        sum(CAST(round(duration_minutes * 10) AS BIGINT)) AS minutes_tenths,
        avg(distance_km) AS avg_km, min(distance_km) AS min_km,
        count(*) FILTER (WHERE NOT is_weekend AND time_of_day IN ('morning', 'evening')) AS commuter_trips,
        count(*) FILTER (WHERE is_weekend OR time_of_day = 'afternoon') AS leisure_trips,
        count(*) FILTER (WHERE time_of_day = 'morning') AS morning_trips,
        count(*) FILTER (WHERE time_of_day = 'afternoon') AS afternoon_trips,
        count(*) FILTER (WHERE time_of_day = 'evening') AS evening_trips,
        count(*) FILTER (WHERE time_of_day = 'night') AS night_trips,
        count(*) FILTER (WHERE NOT is_weekend) AS weekday_trips,
        count(*) FILTER (WHERE is_weekend) AS weekend_trips,
        count(*) FILTER (WHERE month(started_at) IN (12, 1, 2)) AS winter_trips,
        count(*) FILTER (WHERE month(started_at) IN (3, 4, 5)) AS spring_trips,
        count(*) FILTER (WHERE month(started_at) IN (6, 7, 8)) AS summer_trips,
        count(*) FILTER (WHERE month(started_at) IN (9, 10, 11)) AS autumn_trips,
        count(*) FILTER (WHERE is_round_trip) AS round_trips,
        sum(CAST(round(avg_speed_kmh * 10) AS BIGINT)) AS speed_tenths,
        count(avg_speed_kmh) AS speed_n
    FROM trip_facts
    GROUP BY route_id, start_station_id, start_station_name, end_station_id, end_station_name
)
SELECT route_id, start_station_id, start_station_name, end_station_id, end_station_name, total_trips,
    CAST((2 * minutes_tenths + total_trips) // (2 * total_trips) AS DOUBLE) / 10 AS avg_duration_minutes,
    round(avg_km, 2) AS avg_distance_km, round(min_km, 2) AS distance_km,
    commuter_trips, leisure_trips, morning_trips, afternoon_trips, evening_trips, night_trips,
    weekday_trips, weekend_trips, winter_trips, spring_trips, summer_trips, autumn_trips, round_trips,
    CAST((2 * speed_tenths + speed_n) // nullif(2 * speed_n, 0) AS DOUBLE) / 10 AS avg_speed_kmh,
    CAST((2000 * commuter_trips + total_trips) // (2 * total_trips) AS DOUBLE) / 10 AS commuter_pct,
    CAST((2000 * leisure_trips + total_trips) // (2 * total_trips) AS DOUBLE) / 10 AS leisure_pct,
    CASE WHEN commuter_trips > leisure_trips THEN 'commuter'
         WHEN leisure_trips > commuter_trips THEN 'leisure' ELSE 'mixed' END AS route_type
FROM agg

WITH staged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY started_at, ended_at, start_station_id, end_station_id
            ORDER BY duration NULLS FIRST, start_station_name NULLS FIRST,
                     start_station_latitude NULLS FIRST, start_station_longitude NULLS FIRST,
                     end_station_name NULLS FIRST,
                     end_station_latitude NULLS FIRST, end_station_longitude NULLS FIRST) AS rn
        FROM bike_trips)
    WHERE rn = 1
),
valid AS (
    SELECT * FROM staged
    WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND duration >= 0 AND ended_at >= started_at
      AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
      AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
      AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
),
measured AS (
    SELECT *,
        pow(sin(radians(end_station_latitude - start_station_latitude) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin(radians(end_station_longitude - start_station_longitude) / 2), 2) AS h
    FROM valid
),
facts AS (
    SELECT
        md5(strftime(started_at, '%Y-%m-%d %H:%M:%S.%f') || '-' || strftime(ended_at, '%Y-%m-%d %H:%M:%S.%f')
            || '-' || CAST(start_station_id AS VARCHAR) || '-' || CAST(end_station_id AS VARCHAR)) AS trip_id,
        CAST(least(start_station_id, end_station_id) AS VARCHAR) || '-'
            || CAST(greatest(start_station_id, end_station_id) AS VARCHAR) AS route_id,
        started_at, ended_at, duration,
        start_station_id, start_station_name, start_station_latitude, start_station_longitude,
        end_station_id, end_station_name, end_station_latitude, end_station_longitude,
        CAST((duration + 3) // 6 AS DOUBLE) / 10 AS duration_minutes,
        CAST(hour(started_at) AS INTEGER) AS hour_of_day,
        CAST(dayofweek(started_at) + 1 AS INTEGER) AS day_of_week,
        dayofweek(started_at) IN (0, 6) AS is_weekend,
        CASE WHEN hour(started_at) BETWEEN 6 AND 9 THEN 'morning'
             WHEN hour(started_at) BETWEEN 10 AND 16 THEN 'afternoon'
             WHEN hour(started_at) BETWEEN 17 AND 21 THEN 'evening'
             ELSE 'night' END AS time_of_day,
        start_station_id = end_station_id AS is_round_trip,
        2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_km
    FROM measured
),
trip_facts AS (
    SELECT *,
        CASE WHEN duration > 60 AND distance_km > 0.1
             THEN round(distance_km / (CAST(duration AS DOUBLE) / 3600), 1) END AS avg_speed_kmh
    FROM facts
)

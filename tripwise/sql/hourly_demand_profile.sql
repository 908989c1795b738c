-- over facts: all 48 hour and weekend cells with trips and mean duration
, cells AS (SELECT CAST(h AS INTEGER) AS hour_of_day, w AS is_weekend FROM range(24) r(h), (VALUES (true), (false)) v(w))
SELECT c.hour_of_day, c.is_weekend, count(f.trip_id) AS trips,
       CAST((2 * sum(CAST(round(f.duration_minutes * 10) AS BIGINT)) + count(f.trip_id)) // nullif(2 * count(f.trip_id), 0) AS DOUBLE) / 10
           AS avg_duration_minutes
FROM cells c LEFT JOIN trip_facts f ON f.hour_of_day = c.hour_of_day AND f.is_weekend = c.is_weekend
GROUP BY c.hour_of_day, c.is_weekend

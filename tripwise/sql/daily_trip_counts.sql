-- over facts: trips, round trips, weekend flag and mean duration per start date
SELECT CAST(started_at AS DATE) AS day, count(*) AS trips,
       count(*) FILTER (WHERE is_round_trip) AS round_trips,
       dayofweek(CAST(started_at AS DATE)) IN (0, 6) AS is_weekend,
       CAST((2 * sum(CAST(round(duration_minutes * 10) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
           AS avg_duration_minutes
FROM trip_facts GROUP BY CAST(started_at AS DATE)

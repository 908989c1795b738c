-- over facts: bikes out on a trip at each whole hour of the window
, hours AS (
    SELECT h AS hour_start FROM range(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2025-05-01 00:00:00', INTERVAL 1 HOUR) r(h)
)
SELECT hour_start, count(f.trip_id) AS in_progress
FROM hours LEFT JOIN trip_facts f ON f.started_at <= hour_start AND hour_start < f.ended_at
GROUP BY hour_start

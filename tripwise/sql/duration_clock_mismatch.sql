-- over facts: facts whose duration differs from the whole seconds between their times
SELECT trip_id, duration, clock_seconds, duration - clock_seconds AS difference FROM (
    SELECT trip_id, duration, CAST((epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS BIGINT) AS clock_seconds
    FROM trip_facts)
WHERE duration <> clock_seconds

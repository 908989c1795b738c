-- over facts: daily starts and the trailing seven-day total over the window
, daily AS (SELECT CAST(started_at AS DATE) AS day, count(*) AS n FROM trip_facts GROUP BY 1),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2025-05-01', INTERVAL 1 DAY) r(d))
SELECT d.day,
       coalesce((SELECT n FROM daily x WHERE x.day = d.day), 0) AS trips,
       coalesce((SELECT sum(n) FROM daily x WHERE x.day BETWEEN d.day - 6 AND d.day), 0) AS trips_7d
FROM days d

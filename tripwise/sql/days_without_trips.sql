-- over facts: dates of the window without a fact start
SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2025-05-01', INTERVAL 1 DAY) r(d)
WHERE CAST(d AS DATE) NOT IN (SELECT CAST(started_at AS DATE) FROM trip_facts)

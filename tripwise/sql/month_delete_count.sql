-- raw rows that start in March 2025
SELECT DATE '2025-03-01' AS month, count(*) AS deleted FROM bike_trips
WHERE started_at >= TIMESTAMP '2025-03-01' AND started_at < TIMESTAMP '2025-04-01'

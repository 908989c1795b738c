SELECT CAST(m AS DATE) AS month, count(t.started_at) AS trips
FROM range(DATE '2023-01-01', DATE '2025-07-01' + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(m)
LEFT JOIN bike_trips t ON date_trunc('month', t.started_at) = m
GROUP BY m

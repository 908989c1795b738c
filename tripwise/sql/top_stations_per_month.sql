-- over facts: ten start stations with the most departures of each month
, counts AS (
    SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, start_station_id, count(*) AS departures
    FROM trip_facts GROUP BY ALL
)
SELECT month, CAST(rank AS INTEGER) AS rank, start_station_id, departures FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY departures DESC, start_station_id) AS rank FROM counts)
WHERE rank <= 10

-- over facts: raw, staged and fact rows per start month
, steps AS (
    SELECT started_at, 'raw' AS step FROM bike_trips
    UNION ALL SELECT started_at, 'staged' FROM staged
    UNION ALL SELECT started_at, 'fact' FROM trip_facts
)
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month,
       count(*) FILTER (WHERE step = 'raw') AS raw_rows,
       count(*) FILTER (WHERE step = 'staged') AS staged_rows,
       count(*) FILTER (WHERE step = 'fact') AS fact_rows
FROM steps GROUP BY 1

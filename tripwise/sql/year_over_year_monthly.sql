-- over facts: monthly starts against the same month a year earlier
, monthly AS (SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS trips FROM trip_facts GROUP BY 1)
SELECT m.month, m.trips, p.trips AS prev_year_trips,
       CAST(sign(m.trips - p.trips) * ((2000 * abs(m.trips - p.trips) + p.trips) // (2 * p.trips)) AS DOUBLE) / 10 AS yoy_pct
FROM monthly m LEFT JOIN monthly p ON p.month = m.month - INTERVAL 1 YEAR

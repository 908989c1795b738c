-- over facts: the date with most starts in each month, earliest on ties
, daily AS (SELECT CAST(started_at AS DATE) AS day, count(*) AS n FROM trip_facts GROUP BY 1)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, arg_min(day, (-n, day)) AS busiest_date,
       max(n) AS busiest_trips, CAST(sum(n) AS BIGINT) AS month_trips
FROM daily GROUP BY 1

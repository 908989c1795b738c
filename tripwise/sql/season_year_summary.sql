-- over facts: trips and usage per season of each year, December in next year's winter
SELECT CAST(year(started_at) + CASE WHEN month(started_at) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
       CASE WHEN month(started_at) IN (12, 1, 2) THEN 'winter' WHEN month(started_at) IN (3, 4, 5) THEN 'spring'
            WHEN month(started_at) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       count(*) AS trips,
       count(*) FILTER (WHERE NOT is_weekend AND time_of_day IN ('morning', 'evening')) AS commuter_trips,
       count(*) FILTER (WHERE is_weekend OR time_of_day = 'afternoon') AS leisure_trips
FROM trip_facts GROUP BY 1, 2

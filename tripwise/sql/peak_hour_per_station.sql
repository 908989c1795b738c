-- over facts: busiest hour per start station, earliest on ties
, per_hour AS (SELECT start_station_id, hour_of_day, count(*) AS n FROM trip_facts GROUP BY ALL)
SELECT start_station_id, CAST(arg_min(hour_of_day, (-n, hour_of_day)) AS INTEGER) AS peak_hour,
       max(n) AS peak_departures, CAST(sum(n) AS BIGINT) AS departures
FROM per_hour GROUP BY start_station_id

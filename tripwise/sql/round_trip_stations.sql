-- over facts: stations with round trips and their share of departures
SELECT start_station_id, count(*) FILTER (WHERE is_round_trip) AS round_trips, count(*) AS departures,
       CAST((2000 * count(*) FILTER (WHERE is_round_trip) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS round_trip_pct
FROM trip_facts GROUP BY start_station_id HAVING count(*) FILTER (WHERE is_round_trip) > 0

-- over facts: departures per station, hour and weekday or weekend
SELECT start_station_id, hour_of_day, is_weekend, count(*) AS departures FROM trip_facts GROUP BY ALL

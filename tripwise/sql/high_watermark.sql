SELECT CAST(max(started_at) AS DATE) AS max_date FROM bike_trips

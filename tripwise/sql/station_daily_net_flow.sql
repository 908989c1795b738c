-- over facts: departures on start dates and arrivals on end dates per station
, uses AS (
    SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS day, 1 AS dep, 0 AS arr FROM trip_facts
    UNION ALL
    SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM trip_facts
)
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM uses GROUP BY station_id, day

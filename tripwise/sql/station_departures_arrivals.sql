-- over facts: departures, arrivals, net inflow and round trips per station
, uses AS (
    SELECT start_station_id AS station_id, 1 AS dep, 0 AS arr, CAST(is_round_trip AS INTEGER) AS rt FROM trip_facts
    UNION ALL
    SELECT end_station_id, 0, 1, 0 FROM trip_facts
)
SELECT station_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow, CAST(sum(rt) AS BIGINT) AS round_trips
FROM uses GROUP BY station_id

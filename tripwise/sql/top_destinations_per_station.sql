-- over facts: five most frequent end stations per start station
, pairs AS (
    SELECT start_station_id, end_station_id, count(*) AS trips FROM trip_facts GROUP BY ALL
)
SELECT start_station_id, CAST(rank AS INTEGER) AS rank, end_station_id, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY trips DESC, end_station_id) AS rank FROM pairs)
WHERE rank <= 5

-- unique and not-null checks on all station ids and on those equal to 1
WITH ids AS (
    SELECT m.model, i.id
    FROM (SELECT start_station_id AS id FROM bike_trips UNION ALL SELECT end_station_id FROM bike_trips) i
    JOIN (VALUES ('first_example'), ('second_example')) m(model) ON m.model = 'first_example' OR i.id = 1
),
models AS (SELECT unnest(['first_example', 'second_example']) AS model),
repeated AS (SELECT model, id FROM ids WHERE id IS NOT NULL GROUP BY model, id HAVING count(*) > 1),
failures AS (
    SELECT model, 'unique' AS test, (SELECT count(*) FROM repeated r WHERE r.model = m.model) AS failures FROM models m
    UNION ALL
    SELECT model, 'not_null', (SELECT count(*) FROM ids i WHERE i.model = m.model AND i.id IS NULL) FROM models m
)
SELECT model, test, failures, failures = 0 AS passed FROM failures

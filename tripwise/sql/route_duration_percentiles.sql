-- over facts: nearest-rank median and 90th percentile of duration per route id
SELECT route_id, count(*) AS trips,
       CAST(quantile_disc(duration, 0.5) AS BIGINT) AS p50_seconds,
       CAST(quantile_disc(duration, 0.9) AS BIGINT) AS p90_seconds,
       max(duration) AS max_seconds
FROM trip_facts GROUP BY route_id

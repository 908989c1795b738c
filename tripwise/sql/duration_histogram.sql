-- over facts: facts per whole-minute duration bin
SELECT CAST(duration // 60 AS BIGINT) AS minute, count(*) AS trips FROM trip_facts GROUP BY 1

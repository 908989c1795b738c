WITH files AS (
    SELECT CAST(regexp_extract(file_path, '(\d{4})/(\d{2})[^/]*$', 1) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})[^/]*$', 2) || '-01' AS DATE) AS month,
           count(DISTINCT file_path) AS n
    FROM trip_csv_lines GROUP BY 1
)
SELECT CAST(m AS DATE) AS month, coalesce(f.n, 0) AS files, coalesce(f.n, 0) > 0 AS available
FROM range(DATE '2023-01-01', DATE '2025-08-01', INTERVAL 1 MONTH) r(m) LEFT JOIN files f ON f.month = CAST(m AS DATE)

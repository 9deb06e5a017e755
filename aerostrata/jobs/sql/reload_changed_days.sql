SELECT
    dt_referencia,
    count(*) FILTER (dt_sistema IS NULL OR dt_sistema < '2025-12-01') AS rows_before,
    count(*) FILTER (dt_sistema >= '2025-12-01') AS rows_added,
    count(*) AS rows_after,
    rows_added > 0 AS touched
FROM $cleaned_flights
GROUP BY dt_referencia

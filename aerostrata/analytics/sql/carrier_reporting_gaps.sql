SELECT
    id_empresa, min(month_start) AS gap_start, max(month_start) AS gap_end, count(*)::INT AS months
FROM (
    SELECT *, count(passengers) OVER (PARTITION BY id_empresa ORDER BY month_start) AS reports
    FROM $carrier_months
)
WHERE passengers IS NULL
GROUP BY id_empresa, reports

WITH layers (layer, namespace, kind, row_count) AS (
    SELECT 'silver', 'silver', 'table', count(*) FROM voos_silver
    UNION ALL SELECT 'staging', 'staging', 'view', count(*) FROM $staged_flights
    UNION ALL SELECT 'carrier_mart', 'gold', 'table', count(*) FROM $carrier_quarter_mart
    UNION ALL SELECT 'route_mart', 'gold', 'table', count(*) FROM $route_year_mart
),
outcomes AS (
    SELECT layer, count(*) AS checks, count(*) FILTER (status = 'fail') AS failed_checks
    FROM $quality_check_suite
    GROUP BY ALL
)
SELECT *, sum(failed_checks) OVER () = 0 AS released FROM layers JOIN outcomes USING (layer)

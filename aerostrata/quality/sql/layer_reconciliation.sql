WITH fates AS (
    SELECT
        nr_ano_mes_referencia,
        CASE
            WHEN id_basica IS NULL OR id_empresa IS NULL THEN 0
            WHEN flight_date IS NULL THEN 1
            WHEN id_aerodromo_origem::INT <> 0 AND id_aerodromo_destino::INT <> 0 THEN 3
            ELSE 2
        END AS layers_passed
    FROM $dated_raw_flights
)
SELECT
    nr_ano_mes_referencia,
    count(*) AS raw_rows,
    count(*) FILTER (layers_passed = 0) AS missing_id,
    count(*) FILTER (layers_passed > 0) AS silver_rows,
    count(*) FILTER (layers_passed = 1) AS missing_date,
    count(*) FILTER (layers_passed > 1) AS staged_rows,
    count(*) FILTER (layers_passed = 2) AS missing_airport,
    count(*) FILTER (layers_passed > 2) AS route_rows
FROM fates
GROUP BY ALL

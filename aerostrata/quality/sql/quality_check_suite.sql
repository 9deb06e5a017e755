WITH staged AS $staged_flights,
routes AS $route_year_mart,
null_counts AS (
    SELECT 'silver' AS layer, count(*) - count(COLUMNS('^(id_empresa|id_aerodromo|dt_referencia)'))
    FROM voos_silver
    UNION ALL BY NAME
    SELECT 'staging' AS layer, count(*) - count(COLUMNS([
        'id_basica', 'id_empresa', 'dt_referencia', 'ano', 'trimestre', 'mes', 'quantidade_voos',
        'passageiros', 'periodo_sazonal'
    ]))
    FROM staged
    UNION ALL BY NAME
    SELECT 'carrier_mart' AS layer, count(*) - count(COLUMNS([
        'id_empresa', 'nm_empresa', 'ano', 'trimestre', 'total_voos', 'total_passageiros'
    ]))
    FROM $carrier_quarter_mart
    UNION ALL BY NAME
    SELECT 'route_mart' AS layer, count(*) - count(COLUMNS([
        'id_aerodromo_origem', 'id_aerodromo_destino', 'ano', 'total_voos', 'total_passageiros'
    ]))
    FROM routes
),
outcomes (layer, check_name, column_name, failures) AS (
    SELECT layer, 'not_null', name, value FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE layer))
    UNION ALL
    SELECT 'staging', 'accepted_values', column_name, count(value)
    FROM (SELECT unnest(['trimestre', 'mes', 'periodo_sazonal']) AS column_name)
    LEFT JOIN $check_accepted_values USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'route_mart', 'relationships', 'id_aerodromo_origem', count(*)
    FROM routes ANTI JOIN staged USING (id_aerodromo_origem)
    UNION ALL
    SELECT 'route_mart', 'relationships', 'id_aerodromo_destino', count(*)
    FROM routes ANTI JOIN staged USING (id_aerodromo_destino)
    UNION ALL SELECT 'staging', 'negative_passengers', NULL, count(*) FROM $check_negative_passengers
    UNION ALL SELECT 'route_mart', 'invalid_routes', NULL, count(*) FROM $check_invalid_routes
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM outcomes

WITH flags AS (
    SELECT
        'silver' AS layer, id_basica, id_empresa, dt_referencia,
        unnest(['id_empresa', 'id_aerodromo_origem', 'id_aerodromo_destino', 'dt_referencia'])
            AS column_name,
        unnest([
            id_empresa IS NULL, id_aerodromo_origem IS NULL, id_aerodromo_destino IS NULL,
            dt_referencia IS NULL
        ]) AS fails
    FROM voos_silver
    UNION ALL
    SELECT
        'staging', id_basica, id_empresa, dt_referencia,
        unnest(['ano', 'trimestre', 'mes', 'periodo_sazonal']),
        unnest([ano IS NULL, trimestre IS NULL, mes IS NULL, periodo_sazonal IS NULL])
    FROM $staged_flights
)
SELECT layer, column_name, id_basica, id_empresa, dt_referencia FROM flags WHERE fails

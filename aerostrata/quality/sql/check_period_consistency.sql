SELECT *
FROM (
    SELECT
        id_basica, id_empresa, dt_referencia,
        unnest(['ano', 'trimestre', 'mes']) AS column_name,
        unnest([ano, trimestre, mes]) AS stated,
        unnest([year(dt_referencia), quarter(dt_referencia), month(dt_referencia)])::INT AS expected
    FROM $staged_flights
)
WHERE stated <> expected

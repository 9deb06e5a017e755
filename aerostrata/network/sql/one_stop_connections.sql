WITH legs AS (
    SELECT DISTINCT id_empresa, dt_referencia AS day, id_aerodromo_origem AS a, id_aerodromo_destino AS b
    FROM $linking_flights
),
trips AS (
    SELECT year(x.day)::INT AS ano, x.a, y.b, x.b AS via, x.day, x.id_empresa,
        count(*) OVER (PARTITION BY year(x.day), x.a, y.b, x.b) AS through_via
    FROM legs x
    JOIN legs y ON x.id_empresa = y.id_empresa AND x.b = y.a AND y.day - x.day IN (0, 1)
    WHERE x.a <> y.b
        AND NOT EXISTS (FROM legs z WHERE z.a = x.a AND z.b = y.b AND year(z.day) = year(x.day))
)
SELECT ano, a AS id_aerodromo_origem, b AS id_aerodromo_destino,
    count(*) AS connections,
    count(DISTINCT day) AS days,
    count(DISTINCT id_empresa) AS carriers,
    first(via ORDER BY through_via DESC, via) AS via_id
FROM trips
GROUP BY ALL

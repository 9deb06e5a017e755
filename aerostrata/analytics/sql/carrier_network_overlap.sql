WITH networks AS (
    SELECT *, count(*) OVER (PARTITION BY ano, id_empresa) AS routes
    FROM (
        SELECT DISTINCT
            ano, id_empresa, list_sort([id_aerodromo_origem, id_aerodromo_destino]) AS pair
        FROM $linking_flights
    )
)
SELECT
    a.ano,
    a.id_empresa AS carrier_a,
    b.id_empresa AS carrier_b,
    a.routes AS routes_a,
    b.routes AS routes_b,
    count(*) AS shared_routes,
    count(*) / (a.routes + b.routes - count(*)) AS jaccard
FROM networks AS a
JOIN networks AS b
    ON a.ano IS NOT DISTINCT FROM b.ano AND a.pair = b.pair AND a.id_empresa < b.id_empresa
GROUP BY a.ano, a.id_empresa, b.id_empresa, a.routes, b.routes

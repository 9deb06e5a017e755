WITH served AS (
    SELECT DISTINCT
        id_empresa, id_aerodromo_origem, id_aerodromo_destino, year(dt_referencia)::INT AS ano
    FROM $linking_flights
)
SELECT
    id_empresa,
    ano,
    count(*) FILTER (was_served IS NULL) AS opened,
    count(*) FILTER (is_served AND was_served) AS kept,
    count(*) FILTER (is_served IS NULL) AS closed
FROM (SELECT *, true AS is_served FROM served)
FULL JOIN (SELECT * REPLACE (ano + 1 AS ano), true AS was_served FROM served)
    USING (id_empresa, id_aerodromo_origem, id_aerodromo_destino, ano)
WHERE ano <= (SELECT max(ano) FROM served)
GROUP BY ALL

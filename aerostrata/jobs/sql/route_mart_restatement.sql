WITH merged AS $upsert_silver_records,
sides AS (
    SELECT false AS is_after, * FROM $routed_flights
    UNION ALL
    SELECT true, * FROM (WITH voos_silver AS (SELECT * FROM merged) SELECT * FROM $routed_flights)
)
SELECT
    id_aerodromo_origem, id_aerodromo_destino, ano,
    count(*) FILTER (NOT is_after) AS registros_before,
    count(*) FILTER (is_after) AS registros_after,
    sum(if(is_after, 0, passageiros))::BIGINT AS passageiros_before,
    sum(if(is_after, passageiros, 0))::BIGINT AS passageiros_after
FROM sides
GROUP BY ALL
HAVING registros_before <> registros_after OR passageiros_before <> passageiros_after

SELECT
    id_aerodromo,
    ano,
    sum(quantidade_voos * leaves)::BIGINT AS departures,
    sum(quantidade_voos * (1 - leaves))::BIGINT AS arrivals,
    sum(passageiros * leaves)::BIGINT AS passageiros_out,
    sum(passageiros * (1 - leaves))::BIGINT AS passageiros_in,
    fsum(carga_kg) AS carga_kg,
    count(DISTINCT id_empresa) AS carriers
FROM (
    SELECT
        *,
        unnest([id_aerodromo_origem, id_aerodromo_destino]) AS id_aerodromo,
        unnest([1, 0]) AS leaves
    FROM $staged_flights
)
WHERE id_aerodromo <> 0
GROUP BY ALL

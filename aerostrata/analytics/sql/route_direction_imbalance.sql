SELECT
    ano, airport_a, airport_b,
    sum(passageiros * is_ab)::BIGINT AS passageiros_ab,
    sum(passageiros * (1 - is_ab))::BIGINT AS passageiros_ba,
    fsum(carga_kg * is_ab) AS carga_ab,
    fsum(carga_kg * (1 - is_ab)) AS carga_ba,
    if(sum(passageiros) > 0, (passageiros_ab - passageiros_ba) / sum(passageiros), NULL) AS imbalance
FROM (
    SELECT
        *,
        least(id_aerodromo_origem, id_aerodromo_destino) AS airport_a,
        greatest(id_aerodromo_origem, id_aerodromo_destino) AS airport_b,
        (id_aerodromo_origem = airport_a)::INT AS is_ab
    FROM $linking_flights
)
GROUP BY ano, airport_a, airport_b

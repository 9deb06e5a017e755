SELECT
    id_aerodromo_origem,
    date_trunc('week', dt_referencia)::DATE AS week_start,
    count(*) AS registros,
    sum(quantidade_voos)::BIGINT AS total_voos,
    sum(passageiros)::BIGINT AS total_passageiros
FROM $staged_flights
WHERE id_aerodromo_origem <> 0
GROUP BY ALL

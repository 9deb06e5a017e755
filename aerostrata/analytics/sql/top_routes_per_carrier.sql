SELECT
    id_empresa,
    ano,
    (row_number() OVER (
        network ORDER BY total_passageiros DESC, id_aerodromo_origem, id_aerodromo_destino
    ))::INT AS posicao,
    id_aerodromo_origem, id_aerodromo_destino, total_passageiros,
    CASE WHEN sum(total_passageiros) OVER network > 0
        THEN 100 * total_passageiros / sum(total_passageiros) OVER network
    END AS share_pct
FROM (
    SELECT
        id_empresa, ano, id_aerodromo_origem, id_aerodromo_destino,
        sum(passageiros)::BIGINT AS total_passageiros
    FROM $routed_flights
    GROUP BY ALL
)
WINDOW network AS (PARTITION BY id_empresa, ano)
QUALIFY posicao <= 3

WITH competitors AS (
    SELECT id_aerodromo_origem, id_aerodromo_destino, ano, id_empresa, sum(passageiros) AS people
    FROM $routed_flights
    GROUP BY ALL
    HAVING people > 0
),
shares AS (
    SELECT
        *,
        100 * people
            / sum(people) OVER (PARTITION BY id_aerodromo_origem, id_aerodromo_destino, ano) AS pct
    FROM competitors
)
SELECT
    id_aerodromo_origem, id_aerodromo_destino, ano,
    count(*) AS carriers,
    sum(people)::BIGINT AS total_passageiros,
    first(id_empresa ORDER BY people DESC, id_empresa) AS leader_id,
    max(pct) AS leader_share_pct,
    sum(pct * pct) AS hhi
FROM shares
GROUP BY ALL

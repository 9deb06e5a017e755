SELECT
    *,
    CASE WHEN sum(total_passageiros) OVER market > 0
        THEN 100 * total_passageiros / sum(total_passageiros) OVER market
    END AS share_pct,
    (rank() OVER (market ORDER BY total_passageiros DESC))::INT AS posicao
FROM (
    SELECT ano, id_empresa, sum(passageiros)::BIGINT AS total_passageiros
    FROM $staged_flights
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY ano)

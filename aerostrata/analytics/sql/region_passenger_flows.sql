SELECT
    *,
    CASE WHEN sum(total_passageiros) OVER origin > 0
        THEN 100 * total_passageiros / sum(total_passageiros) OVER origin
    END AS share_pct
FROM (
    SELECT
        ano,
        if(nm_regiao_origem SIMILAR TO ' *', NULL, nm_regiao_origem) AS regiao_origem,
        if(nm_regiao_destino SIMILAR TO ' *', NULL, nm_regiao_destino) AS regiao_destino,
        count(*) AS registros,
        sum(passageiros)::BIGINT AS total_passageiros
    FROM $staged_flights
    GROUP BY ALL
)
WINDOW origin AS (PARTITION BY ano, regiao_origem)

WITH staged AS $staged_flights,
regions AS (
    SELECT id, max(region) AS regiao
    FROM (
        SELECT id_aerodromo_origem AS id, nm_regiao_origem AS region FROM staged
        UNION ALL SELECT id_aerodromo_destino, nm_regiao_destino FROM staged
    )
    GROUP BY ALL
)
SELECT
    strftime(dt_referencia, '%Y%m%d')::BIGINT AS data_id,
    id_empresa AS empresa_id,
    id_aerodromo_origem AS aeroporto_origem_id,
    passageiros,
    quantidade_voos,
    year(dt_referencia)::INT AS ano,
    quarter(dt_referencia)::INT AS trimestre,
    max(nm_empresa) OVER (PARTITION BY id_empresa) AS nome_empresa,
    regiao
FROM staged
LEFT JOIN regions ON id = id_aerodromo_origem

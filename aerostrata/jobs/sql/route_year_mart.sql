-- The mean is rounded in whole billionths, because DuckDB would divide decimals as doubles.
WITH totals AS (
    SELECT
        COLUMNS('_(origem|destino)'),
        ano,
        count(*) AS registros,
        sum(quantidade_voos)::BIGINT AS total_voos,
        sum(passageiros)::BIGINT AS total_passageiros,
        sum((distancia_km::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT) AS km,
        fsum(carga_kg) AS cargo
    FROM $routed_flights
    GROUP BY ALL
)
SELECT
    * EXCLUDE (km, cargo),
    (sign(km) * ((abs(km) // registros + 5000000) // 10000000) * 0.01)::DECIMAL(18, 2)
        AS distancia_media_km,
    cargo AS total_carga_kg
FROM totals

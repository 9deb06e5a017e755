-- Means are rounded in whole billionths, because DuckDB would divide decimals as doubles.
WITH totals AS (
    SELECT
        id_empresa, nm_empresa, sg_empresa_iata, nm_pais, ano, trimestre, periodo_sazonal,
        count(*) AS registros,
        sum(quantidade_voos)::BIGINT AS total_voos,
        sum(passageiros)::BIGINT AS total_passageiros,
        fsum(carga_kg) AS total_carga_kg,
        fsum(horas_voadas) AS total_horas_voadas,
        sum((distancia_km::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT) AS km,
        sum((assentos_ofertados::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT) AS seats
    FROM $staged_flights
    GROUP BY ALL
)
SELECT
    * EXCLUDE (km, seats),
    (sign(km) * ((abs(km) // registros + 5000000) // 10000000) * 0.01)::DECIMAL(18, 2)
        AS media_distancia_km,
    seats / 1e9 AS total_assentos_ofertados,
    (0.01 * CASE
        WHEN seats <= 0 THEN 0
        ELSE sign(total_passageiros) * ((abs(total_passageiros) * 2e13::HUGEINT // seats + 1) // 2)
    END)::DECIMAL(18, 2) AS taxa_ocupacao_pct
FROM totals

WITH carriers AS (
    SELECT
        nm_empresa,
        sum((media_distancia_km::DECIMAL(28, 2) * 100)::HUGEINT * registros) AS hundredths,
        sum(registros) AS n
    FROM $carrier_quarter_mart
    GROUP BY ALL
)
SELECT
    nm_empresa,
    (sign(hundredths) * ((2 * abs(hundredths) // n + 1) // 2) * 0.01)::DECIMAL(18, 2)
        AS media_distancia_km
FROM carriers
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10

WITH totals AS (
    SELECT
        id_empresa, ano, trimestre,
        grouping(trimestre) = 1 AS is_year,
        sum(passageiros) AS people,
        sum((assentos_ofertados::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT) AS seats
    FROM $staged_flights
    GROUP BY id_empresa, ano, ROLLUP (trimestre)
),
factors AS (
    SELECT
        *,
        (0.01 * CASE
            WHEN seats <= 0 THEN 0
            ELSE sign(people) * ((abs(people) * 2e13::HUGEINT // seats + 1) // 2)
        END)::DECIMAL(18, 2) AS factor
    FROM totals
)
SELECT
    id_empresa,
    ano,
    max(factor) FILTER (trimestre = 1) AS ocupacao_q1,
    max(factor) FILTER (trimestre = 2) AS ocupacao_q2,
    max(factor) FILTER (trimestre = 3) AS ocupacao_q3,
    max(factor) FILTER (trimestre = 4) AS ocupacao_q4,
    max(factor) FILTER (is_year) AS ocupacao_ano
FROM factors
GROUP BY ALL

WITH reported AS (
    SELECT ano, trimestre, count(*) AS n, sum(passageiros) AS passengers
    FROM $staged_flights GROUP BY ALL
), dated AS (
    SELECT year(dt_referencia)::INTEGER AS y, quarter(dt_referencia)::INTEGER AS q,
           count(*) AS n, sum(passageiros) AS passengers
    FROM $staged_flights GROUP BY ALL
)
SELECT coalesce(ano, y) AS ano, coalesce(trimestre, q) AS trimestre,
       coalesce(reported.n, 0) AS registros_reported,
       coalesce(dated.n, 0) AS registros_dated,
       coalesce(reported.passengers, 0)::BIGINT AS passageiros_reported,
       coalesce(dated.passengers, 0)::BIGINT AS passageiros_dated,
       passageiros_reported - passageiros_dated AS passageiros_difference
FROM reported FULL JOIN dated ON ano = y AND trimestre = q

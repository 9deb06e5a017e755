-- Every month from a carrier's first to its last; passengers are null in one without records.
WITH reported AS (
    SELECT
        id_empresa,
        date_trunc('month', dt_referencia)::DATE AS month_start,
        sum(passageiros)::BIGINT AS passengers
    FROM $staged_flights
    GROUP BY ALL
),
calendar AS (
    SELECT
        id_empresa,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM reported
    GROUP BY id_empresa
)
SELECT * FROM calendar LEFT JOIN reported USING (id_empresa, month_start)

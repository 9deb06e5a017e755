-- One file per month holds as long as no month exceeds the rows allowed per file.
SELECT
    date_trunc('month', dt_referencia)::DATE AS month_start,
    count(DISTINCT dt_referencia) AS days,
    count(*) AS registros,
    sum(kg_carga_paga) AS carga_kg,
    1::BIGINT AS files
FROM $cleaned_flights
GROUP BY 1

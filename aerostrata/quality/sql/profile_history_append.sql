SELECT
    run_ts,
    run_ts::DATE AS run_date,
    count(id_basica) AS total_rows,
    count(id_basica) - count(dt_referencia) AS dt_referencia_nulls,
    count(id_basica) - count(kg_carga_paga) AS kg_carga_paga_nulls,
    avg(kg_carga_paga) AS kg_carga_paga_mean,
    stddev_samp(kg_carga_paga) AS kg_carga_paga_stddev
FROM (
    VALUES (TIMESTAMP '2025-07-01', false), (TIMESTAMP '2026-07-01', true)
) AS runs (run_ts, sees_all)
LEFT JOIN $typed_deliveries ON sees_all OR dt_sistema < '2025-07-01'
GROUP BY run_ts

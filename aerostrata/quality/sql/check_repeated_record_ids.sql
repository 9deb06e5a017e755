SELECT
    id_basica,
    sum(copies)::BIGINT AS n_records,
    count(*) AS n_versions,
    min(dt_referencia) AS first_date,
    max(dt_referencia) AS last_date
FROM (SELECT *, count(*) AS copies FROM voos_silver WHERE id_basica IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING n_records >= 2

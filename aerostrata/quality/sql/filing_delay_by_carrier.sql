WITH delays AS (
    SELECT id_empresa, try_strptime(dt_sistema[:10], '%Y-%m-%d')::DATE - dt_referencia AS delay
    FROM $typed_deliveries
    WHERE dt_sistema[:10] SIMILAR TO '\d{4}-\d\d-\d\d'
)
SELECT
    id_empresa,
    count(*) AS registros,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100]::INT AS median_days,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100]::INT AS p95_days,
    max(delay)::INT AS max_days
FROM delays
WHERE delay IS NOT NULL
GROUP BY ALL

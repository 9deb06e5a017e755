WITH years AS (
    SELECT nm_empresa, ano, sum(carga_kg::DECIMAL(30, 9)) AS cargo FROM $staged_flights GROUP BY ALL
)
SELECT nm_empresa, ano, cargo::DOUBLE AS total_carga_kg
FROM (SELECT *, sum(cargo) OVER (PARTITION BY nm_empresa) AS overall FROM years)
QUALIFY dense_rank() OVER (ORDER BY overall DESC, nm_empresa NULLS LAST) <= 10

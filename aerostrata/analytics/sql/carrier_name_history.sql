WITH days AS (
    SELECT id_empresa, dt_referencia, max(nm_empresa) AS name
    FROM $usable_flights
    WHERE nm_empresa IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id_empresa ORDER BY dt_referencia)
            - row_number() OVER (PARTITION BY id_empresa, name ORDER BY dt_referencia) AS island
    FROM days
),
runs AS (SELECT id_empresa, name, island, min(dt_referencia) AS valid_from FROM islands GROUP BY ALL)
SELECT
    id_empresa,
    (row_number() OVER carrier)::INT AS version,
    name AS nm_empresa,
    valid_from,
    lead(valid_from) OVER carrier AS valid_to
FROM runs
WINDOW carrier AS (PARTITION BY id_empresa ORDER BY valid_from)

WITH raw AS (SELECT * FROM $dated_raw_flights WHERE id_basica IS NOT NULL AND id_empresa IS NOT NULL)
SELECT column_name, value, count(*) AS n_records, count(DISTINCT id_empresa::INT) AS n_carriers
FROM (
    SELECT 'dt_referencia' AS column_name, dt_referencia AS value, id_empresa
    FROM raw
    WHERE flight_date IS NULL
    UNION ALL
    SELECT 'nr_ano_referencia', nr_ano_referencia, id_empresa
    FROM raw
    WHERE trim(nr_ano_referencia) NOT SIMILAR TO '[+-]?\d+'
        OR try_cast(nr_ano_referencia AS INT) IS NULL
    UNION ALL
    SELECT 'nr_passag_pagos', nr_passag_pagos, id_empresa
    FROM raw
    WHERE if(nr_passag_pagos SIMILAR TO '[ \d.eE+-]+', try_cast(nr_passag_pagos AS DOUBLE), NULL) IS NULL
)
WHERE value IS NOT NULL
GROUP BY ALL

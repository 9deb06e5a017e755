WITH records AS (
    SELECT *, if(nr_passag_pagos SIMILAR TO '[ \d.eE+-]+', try_cast(nr_passag_pagos AS DOUBLE), NULL)
        AS passengers
    FROM $cleaned_flights
)
SELECT id_basica, id_empresa, dt_referencia, column_name, filed, expected
FROM records, LATERAL (VALUES
    ('nr_ask', nr_ask, km_distancia * nr_assentos_ofertados),
    ('nr_rpk', nr_rpk, km_distancia * passengers),
    ('nr_atk', nr_atk, km_distancia * kg_payload / 1000),
    ('nr_rtk', nr_rtk, km_distancia * kg_peso / 1000)
) AS units (column_name, filed, expected)
WHERE abs(filed - expected) > 1 + 0.01 * abs(expected)

SELECT
    dt_sistema[:10] AS delivery_day,
    count(*) AS registros,
    count(*) FILTER (id_basica IS NULL OR id_empresa IS NULL) AS missing_id,
    count(*) FILTER (flight_date IS NULL) AS bad_date,
    count(*) FILTER (id_aerodromo_origem IS NULL OR id_aerodromo_destino IS NULL) AS missing_airport,
    count(*) - count(*) FILTER (
        nr_trimestre_referencia SIMILAR TO ' *\+?0*[1-4] *'
        AND nr_mes_referencia SIMILAR TO ' *\+?0*([1-9]|1[0-2]) *'
    ) AS bad_period,
    count(*) FILTER (
        nr_passag_pagos SIMILAR TO '[ \d.eE+-]+' AND try_cast(nr_passag_pagos AS DOUBLE) < -0.5
    ) AS negative_passengers
FROM $dated_raw_flights
GROUP BY ALL

SELECT *, NOT (missing_key OR missing_carrier_name OR missing_airport OR bad_period
               OR bad_passengers OR not_flown) AS is_sound
FROM (
    SELECT *,
           id_basica IS NULL OR id_empresa IS NULL OR dt_referencia IS NULL AS missing_key,
           nm_empresa IS NULL AS missing_carrier_name,
           id_aerodromo_origem IS NULL OR id_aerodromo_destino IS NULL AS missing_airport,
           nr_ano_referencia IS NULL
               OR coalesce(nr_trimestre_referencia, 0) NOT BETWEEN 1 AND 4
               OR coalesce(nr_mes_referencia, 0) NOT BETWEEN 1 AND 12 AS bad_period,
           coalesce(nr_passag_pagos < -0.5 OR nr_passag_pagos >= 2147483647.5, false) AS bad_passengers,
           coalesce(id_aerodromo_origem, 0) <> 0 AND coalesce(id_aerodromo_destino, 0) <> 0
               AND (coalesce(nr_decolagem, 0) <= 0 OR coalesce(km_distancia, 0) < 0.005) AS not_flown
    FROM voos_silver
)

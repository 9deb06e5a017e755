-- Counts from -0.5 upward round to zero or more.
SELECT id_basica, id_empresa, dt_referencia, round_even(nr_passag_pagos, 0)::INT AS passageiros
FROM $usable_flights
WHERE nr_passag_pagos < -0.5

SELECT
    COLUMNS('^(id|nm|sg|dt)_'),
    nr_ano_referencia AS ano,
    nr_trimestre_referencia AS trimestre,
    nr_mes_referencia AS mes,
    coalesce(nr_decolagem, 0) AS quantidade_voos,
    coalesce(round_even(nr_passag_pagos, 0), 0)::INT AS passageiros,
    coalesce(kg_carga_paga, 0) AS carga_kg,
    coalesce(nr_horas_voadas, 0) AS horas_voadas,
    coalesce(km_distancia, 0) AS distancia_km,
    coalesce(nr_assentos_ofertados, 0) AS assentos_ofertados,
    periodo_sazonal
FROM $usable_flights
LEFT JOIN $seasons ON quarter = nr_trimestre_referencia

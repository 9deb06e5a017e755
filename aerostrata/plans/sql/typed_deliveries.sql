-- Raw records as silver rows, with their time of delivery.
SELECT
    id_basica, id_empresa, nm_empresa, sg_empresa_iata, nm_pais,
    id_aerodromo_origem::INT AS id_aerodromo_origem,
    nm_aerodromo_origem, nm_municipio_origem, sg_uf_origem, nm_regiao_origem,
    id_aerodromo_destino::INT AS id_aerodromo_destino,
    nm_aerodromo_destino, nm_municipio_destino, sg_uf_destino, nm_regiao_destino,
    dt_referencia,
    CASE WHEN regexp_full_match(trim(nr_ano_referencia), '[+-]?\d+')
        THEN try_cast(nr_ano_referencia AS INT)
    END AS nr_ano_referencia,
    nr_trimestre_referencia::INT AS nr_trimestre_referencia,
    nr_mes_referencia::INT AS nr_mes_referencia,
    nr_decolagem::INT AS nr_decolagem,
    if(nr_passag_pagos SIMILAR TO '[ \d.eE+-]+', try_cast(nr_passag_pagos AS DOUBLE), NULL)
        AS nr_passag_pagos,
    kg_carga_paga, nr_horas_voadas, km_distancia, nr_assentos_ofertados, dt_sistema
FROM $cleaned_flights

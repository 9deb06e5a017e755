SELECT *, count(*) OVER (PARTITION BY id_basica) AS deliveries
FROM $typed_deliveries
QUALIFY row_number() OVER (
    PARTITION BY id_basica
    ORDER BY
        dt_sistema DESC NULLS LAST, id_empresa DESC NULLS LAST, nm_empresa DESC NULLS LAST,
        sg_empresa_iata DESC NULLS LAST, nm_pais DESC NULLS LAST,
        id_aerodromo_origem DESC NULLS LAST, nm_aerodromo_origem DESC NULLS LAST,
        nm_municipio_origem DESC NULLS LAST, sg_uf_origem DESC NULLS LAST,
        nm_regiao_origem DESC NULLS LAST,
        id_aerodromo_destino DESC NULLS LAST, nm_aerodromo_destino DESC NULLS LAST,
        nm_municipio_destino DESC NULLS LAST, sg_uf_destino DESC NULLS LAST,
        nm_regiao_destino DESC NULLS LAST,
        dt_referencia DESC NULLS LAST, nr_ano_referencia DESC NULLS LAST,
        nr_trimestre_referencia DESC NULLS LAST, nr_mes_referencia DESC NULLS LAST,
        nr_decolagem DESC NULLS LAST, nr_passag_pagos DESC NULLS LAST,
        kg_carga_paga DESC NULLS LAST, nr_horas_voadas DESC NULLS LAST,
        km_distancia DESC NULLS LAST, nr_assentos_ofertados DESC NULLS LAST
) = 1

SELECT * EXCLUDE (record)
FROM (
    PIVOT $delivered_values
    ON column_name IN (
        'id_basica', 'id_empresa', 'nm_empresa', 'sg_empresa_iata', 'nm_pais',
        'id_aerodromo_origem', 'nm_aerodromo_origem', 'nm_municipio_origem', 'sg_uf_origem',
        'nm_regiao_origem', 'id_aerodromo_destino', 'nm_aerodromo_destino', 'nm_municipio_destino',
        'sg_uf_destino', 'nm_regiao_destino', 'dt_referencia', 'nr_ano_referencia',
        'nr_trimestre_referencia', 'nr_mes_referencia', 'nr_decolagem', 'nr_passag_pagos',
        'kg_carga_paga', 'nr_horas_voadas', 'km_distancia', 'nr_assentos_ofertados'
    )
    USING first(value)
    GROUP BY nm_arquivo, record
)

SELECT
    * EXCLUDE (flight_date) REPLACE (
        id_empresa::INT AS id_empresa,
        id_aerodromo_origem::SMALLINT AS id_aerodromo_origem,
        id_aerodromo_destino::SMALLINT AS id_aerodromo_destino,
        flight_date AS dt_referencia,
        nr_trimestre_referencia::TINYINT AS nr_trimestre_referencia,
        nr_mes_referencia::SMALLINT AS nr_mes_referencia,
        trunc(replace(nr_decolagem, ',', '.')::DOUBLE)::TINYINT AS nr_decolagem,
        replace(kg_carga_paga, ',', '.')::DOUBLE AS kg_carga_paga,
        replace(nr_horas_voadas, ',', '.')::DOUBLE AS nr_horas_voadas,
        replace(km_distancia, ',', '.')::DOUBLE AS km_distancia,
        replace(nr_assentos_ofertados, ',', '.')::DOUBLE AS nr_assentos_ofertados,
        nr_voo::SMALLINT AS nr_voo,
        nr_escala_destino::SMALLINT AS nr_escala_destino,
        nr_semestre_referencia::SMALLINT AS nr_semestre_referencia,
        nr_semana_referencia::TINYINT AS nr_semana_referencia,
        nr_dia_referencia::TINYINT AS nr_dia_referencia,
        lt_combustivel::DOUBLE AS lt_combustivel,
        replace(kg_payload, ',', '.')::DOUBLE AS kg_payload,
        kg_bagagem_livre::DOUBLE AS kg_bagagem_livre,
        kg_bagagem_excesso::DOUBLE AS kg_bagagem_excesso,
        kg_carga_gratis::DOUBLE AS kg_carga_gratis,
        kg_correio::DOUBLE AS kg_correio,
        kg_peso::DOUBLE AS kg_peso,
        replace(nr_velocidade_media, ',', '.')::DOUBLE AS nr_velocidade_media,
        nr_pax_gratis_km::DOUBLE AS nr_pax_gratis_km,
        replace(nr_carga_paga_km, ',', '.')::DOUBLE AS nr_carga_paga_km,
        nr_carga_gratis_km::DOUBLE AS nr_carga_gratis_km,
        nr_correio_km::DOUBLE AS nr_correio_km,
        nr_bagagem_paga_km::DOUBLE AS nr_bagagem_paga_km,
        replace(nr_bagagem_gratis_km, ',', '.')::DOUBLE AS nr_bagagem_gratis_km,
        nr_ask::DOUBLE AS nr_ask,
        nr_rpk::DOUBLE AS nr_rpk,
        nr_atk::DOUBLE AS nr_atk,
        nr_rtk::DOUBLE AS nr_rtk
    ),
    nr_ano_mes_referencia AS nm_ano_mes_referencia,
    nr_chave AS nm_chave,
    nr_singular AS nm_singular
FROM $dated_raw_flights
WHERE id_basica IS NOT NULL AND id_empresa IS NOT NULL

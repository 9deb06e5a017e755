WITH sound_records AS MATERIALIZED (
    SELECT * FROM $record_faults
    WHERE NOT (missing_key OR missing_carrier_name OR missing_airport OR bad_period OR bad_passengers)
    WINDOW route AS (
        PARTITION BY nr_ano_referencia,
            id_aerodromo_origem, nm_aerodromo_origem, nm_municipio_origem, sg_uf_origem,
            nm_regiao_origem, id_aerodromo_destino, nm_aerodromo_destino, nm_municipio_destino,
            sg_uf_destino, nm_regiao_destino
    )
    QUALIFY 0 IN (id_aerodromo_origem, id_aerodromo_destino)
        OR sum(nr_decolagem) OVER route > 0 AND avg(coalesce(km_distancia, 0)) OVER route >= 0.005
)
SELECT * FROM (
    WITH voos_silver AS (SELECT * FROM sound_records)
    SELECT * FROM $carrier_quarter_mart
)

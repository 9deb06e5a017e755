-- The delivered values that do not fit their column's numeric type.
WITH rules AS (
    SELECT
        *,
        CASE
            WHEN column_name = 'id_empresa' THEN 2 ** 31
            WHEN column_name IN (
                'id_aerodromo_origem', 'id_aerodromo_destino', 'nr_mes_referencia', 'nr_voo',
                'nr_escala_destino', 'nr_semestre_referencia'
            ) THEN 2 ** 15
            WHEN column_name IN (
                'nr_trimestre_referencia', 'nr_decolagem', 'nr_semana_referencia',
                'nr_dia_referencia'
            ) THEN 2 ** 7
        END AS bound,
        column_name IN (
            'nr_decolagem', 'kg_carga_paga', 'nr_horas_voadas', 'km_distancia',
            'nr_assentos_ofertados', 'kg_payload', 'nr_velocidade_media', 'nr_carga_paga_km',
            'nr_bagagem_gratis_km'
        ) AS takes_comma,
        trim(if(takes_comma, replace(value, ',', '.'), value), ' ') AS number
    FROM $delivered_values
    WHERE value IS NOT NULL
)
SELECT nm_arquivo, record, column_name, value
FROM rules
WHERE (takes_comma OR bound > 0 OR column_name SIMILAR TO '(kg|lt)_.*|nr_(.*_km|ask|rpk|atk|rtk)')
    AND NOT (
        regexp_full_match(number, CASE
            WHEN takes_comma OR bound IS NULL THEN '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            ELSE '[+-]?\d+'
        END)
        AND coalesce(trunc(try_cast(number AS DOUBLE)) BETWEEN -bound AND bound - 1, true)
    )

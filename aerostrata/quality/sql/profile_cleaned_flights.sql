WITH cleaned AS $cleaned_flights,
numbers AS (
    SELECT COLUMNS(lambda name: regexp_full_match(name, concat_ws('|',
        'id_(empresa|aerodromo.*)',
        '(kg|km|lt)_.*',
        'nr_(trimestre|mes|semestre|semana|dia)_referencia',
        'nr_(decolagem|horas_voadas|assentos_ofertados|voo|escala_destino|velocidade_media)',
        'nr_(.*_km|ask|rpk|atk|rtk)'
    )))
    FROM cleaned
)
SELECT *
FROM (SELECT count(*) AS total_rows, count(*) - count(COLUMNS('(.*)')) AS "\1_nulls" FROM cleaned)
POSITIONAL JOIN (
    SELECT avg(COLUMNS('(.*)')) AS "\1_mean", stddev_samp(COLUMNS('(.*)')) AS "\1_stddev"
    FROM numbers
)

WITH formats (date_format, shape, layout) AS (
    VALUES
        ('yyyy-M-d', '\d{4}-\d\d?-\d\d?', '%Y-%m-%d'),
        ('yyyy/M/d', '\d{4}/\d\d?/\d\d?', '%Y/%m/%d'),
        ('d/M/yyyy', '\d\d?/\d\d?/\d{4}', '%d/%m/%Y'),
        ('d-M-yyyy', '\d\d?-\d\d?-\d{4}', '%d-%m-%Y')
),
readings AS (
    SELECT DISTINCT dt_referencia AS date_text, date_format,
        try_strptime(dt_referencia, ['%Y-%m-%d', '%Y/%m/%d'])::DATE AS year_first,
        try_strptime(dt_referencia, ['%d/%m/%Y', '%d-%m-%Y'])::DATE AS day_first,
        if(layout LIKE '%d', year_first, day_first) AS day
    FROM voos_raw JOIN formats ON regexp_full_match(dt_referencia, shape)
)
SELECT id_basica, id_empresa::INT AS id_empresa, dt_referencia AS date_text, date_format,
    day AS dt_referencia
FROM $identified_flights
LEFT JOIN (FROM readings WHERE year(day) > 0) ON date_text = dt_referencia

WITH rejected AS (SELECT DISTINCT nm_arquivo, record, true AS is_bad FROM $rejected_values),
records AS (
    SELECT
        nm_arquivo,
        fields[list_position(header, 'id_basica')] AS id,
        fields[list_position(header, 'id_empresa')] AS carrier,
        fields[list_position(header, 'dt_referencia')] AS day,
        fields[list_position(header, 'nr_ano_referencia')] AS year,
        fields[list_position(header, 'nr_passag_pagos')] AS passengers,
        fields[list_position(header, 'kg_carga_paga')] AS cargo,
        fields[list_position(header, 'nr_horas_voadas')] AS hours,
        CASE
            WHEN ragged THEN 'ragged'
            WHEN is_bad THEN 'bad_value'
            WHEN id IS NULL OR carrier IS NULL THEN 'missing_id'
            ELSE 'loaded'
        END AS outcome
    FROM $delivered_records
    LEFT JOIN rejected USING (nm_arquivo, record)
    WHERE record IS NOT NULL
)
SELECT
    nm_arquivo,
    outcome,
    id AS id_basica,
    carrier::INT AS id_empresa,
    if(day SIMILAR TO '\d{4}-\d{1,2}-\d{1,2}', try_strptime(day, '%Y-%m-%d'), NULL)::DATE
        AS dt_referencia,
    if(trim(year) SIMILAR TO '[+-]?\d+', try_cast(year AS INT), NULL) AS nr_ano_referencia,
    if(passengers SIMILAR TO '[ \d.eE+-]+', try_cast(passengers AS DOUBLE), NULL) AS nr_passag_pagos,
    replace(cargo, ',', '.')::DOUBLE AS kg_carga_paga,
    replace(hours, ',', '.')::DOUBLE AS nr_horas_voadas
FROM records
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT nm_arquivo, outcome, if(outcome = 'ragged', NULL, id) AS id_basica
FROM records
WHERE outcome <> 'loaded'

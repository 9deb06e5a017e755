-- Each field of each archived record that is not ragged, under its header name.
SELECT nm_arquivo, record, unnest(header) AS column_name, unnest(fields) AS value
FROM $delivered_records
WHERE NOT ragged

WITH expected AS (SELECT list(column_name) AS names FROM (DESCRIBE voos_raw)),
rejected AS (SELECT DISTINCT nm_arquivo, record, true AS is_bad FROM $rejected_values)
SELECT
    nm_arquivo,
    CASE
        WHEN header IS NULL THEN 'missing'
        WHEN header = (SELECT names FROM expected) THEN 'ok'
        WHEN list_sort(header) = (SELECT list_sort(names) FROM expected) THEN 'reordered'
        ELSE 'different'
    END AS header_status,
    records,
    ragged_records,
    bad_records,
    header IS NOT DISTINCT FROM (SELECT names FROM expected) AND ragged_records + bad_records = 0
        AS loadable
FROM (
    SELECT
        nm_arquivo,
        header,
        count(record) AS records,
        count(*) FILTER (ragged) AS ragged_records,
        count(is_bad) AS bad_records
    FROM $delivered_records
    LEFT JOIN rejected USING (nm_arquivo, record)
    GROUP BY ALL
)

SELECT
    column_name,
    value,
    count(*) AS n_records,
    count(DISTINCT nm_arquivo) AS n_files,
    min(nm_arquivo) AS first_file
FROM $rejected_values
GROUP BY ALL

WITH sizes AS (
    SELECT nm_arquivo, count(*) FILTER (NOT ragged) AS records FROM $delivered_records GROUP BY ALL
),
files AS (
    SELECT
        *,
        first(nm_arquivo) OVER (PARTITION BY conteudo ORDER BY recebido_em, nm_arquivo) AS original
    FROM arquivos_csv
    JOIN sizes USING (nm_arquivo)
)
SELECT
    nm_arquivo,
    if(recebido_em < TIMESTAMP '2025-09-01', 1, 2) AS run,
    nullif(original, nm_arquivo) AS copy_of,
    if(original = nm_arquivo, records, 0) AS rows_loaded
FROM files

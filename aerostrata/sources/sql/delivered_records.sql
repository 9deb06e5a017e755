-- Each archived record as its fields, beside its file's header. Splitting at the quotes leaves the
-- unquoted text in every other piece; only there do line ends and commas become separators.
WITH marked AS (
    SELECT
        nm_arquivo,
        array_to_string([
            if(place % 2 = 0, piece,
               replace(regexp_replace(piece, '\r?\n', chr(30), 'g'), ',', chr(31)))
            FOR piece, place IN string_split(regexp_replace(conteudo, '^\x{FEFF}', ''), '"')
        ], '"') AS text
    FROM arquivos_csv
),
files AS (
    SELECT
        nm_arquivo,
        [
            [
                if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
                FOR field IN string_split(line, chr(31))
            ]
            FOR line IN string_split(text, chr(30)) IF line <> ''
        ] AS lines
    FROM marked
)
SELECT *, len(fields) <> len(header) AS ragged
FROM (
    SELECT
        nm_arquivo,
        lines[1] AS header,
        unnest(range(1, len(lines))) AS record,
        unnest(lines[2:]) AS fields
    FROM files
    UNION ALL SELECT nm_arquivo, lines[1], NULL, NULL FROM files WHERE len(lines) < 2
)

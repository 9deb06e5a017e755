-- The Brazilian travel season of each quarter.
SELECT *
FROM (
    VALUES
        (1, 'Q1 - Verão/Carnaval'),
        (2, 'Q2 - Outono'),
        (3, 'Q3 - Inverno/Férias'),
        (4, 'Q4 - Primavera/Natal')
) AS seasons (quarter, periodo_sazonal)

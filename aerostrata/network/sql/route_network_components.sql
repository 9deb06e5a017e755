WITH RECURSIVE links AS (
    SELECT DISTINCT
        year(dt_referencia)::INT AS ano,
        unnest([id_aerodromo_origem, id_aerodromo_destino]) AS src,
        unnest([id_aerodromo_destino, id_aerodromo_origem]) AS dst
    FROM $linking_flights
),
-- Only an airport smaller than all its neighbours can be the smallest of its group.
reached (ano, id_aerodromo, start) AS (
    SELECT ano, src, src FROM links GROUP BY ano, src HAVING src < min(dst)
    UNION
    SELECT links.ano, dst, start
    FROM reached
    JOIN links ON links.ano = reached.ano AND src = id_aerodromo
)
SELECT *, count(*) OVER (PARTITION BY ano, component_id) AS component_size
FROM (SELECT ano, id_aerodromo, min(start) AS component_id FROM reached GROUP BY ALL)

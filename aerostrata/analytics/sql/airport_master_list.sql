WITH staged AS $staged_flights,
mentions (id_aerodromo, name, city, state, region) AS (
    SELECT COLUMNS('_origem') FROM staged UNION ALL SELECT COLUMNS('_destino') FROM staged
),
counted AS (
    SELECT
        *,
        count(name) OVER (PARTITION BY id_aerodromo, name) AS n_name,
        count(city) OVER (PARTITION BY id_aerodromo, city) AS n_city,
        count(state) OVER (PARTITION BY id_aerodromo, state) AS n_state,
        count(region) OVER (PARTITION BY id_aerodromo, region) AS n_region
    FROM mentions
    WHERE id_aerodromo <> 0
)
SELECT
    id_aerodromo,
    first(name ORDER BY n_name DESC, name) AS nm_aerodromo,
    first(city ORDER BY n_city DESC, city) AS nm_municipio,
    first(state ORDER BY n_state DESC, state) AS sg_uf,
    first(region ORDER BY n_region DESC, region) AS nm_regiao,
    count(*) AS mentions,
    count(DISTINCT [name, city, state, region]) AS variants
FROM counted
GROUP BY ALL

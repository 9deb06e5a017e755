WITH seen AS (
    SELECT DISTINCT ON (id_empresa) id_empresa, nm_empresa
    FROM $usable_flights
    ORDER BY id_empresa, nm_empresa IS NULL, dt_referencia DESC, nm_empresa DESC
),
judged AS (
    SELECT
        *,
        CASE
            WHEN empresa_id IS NULL THEN 'inserted'
            WHEN nm_empresa IS NOT NULL AND nm_empresa IS DISTINCT FROM nome_empresa THEN 'updated'
            ELSE 'unchanged'
        END AS action
    FROM dim_empresa
    FULL JOIN seen ON id_empresa = empresa_id
)
SELECT
    coalesce(empresa_id, id_empresa) AS empresa_id,
    if(action = 'unchanged', judged.nome_empresa, nm_empresa) AS nome_empresa,
    judged.nome_empresa AS previous_name,
    action
FROM judged

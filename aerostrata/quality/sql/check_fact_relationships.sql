SELECT column_name, missing_id, count(*) AS n_records
FROM (
    SELECT 'data_id' AS column_name, data_id AS missing_id
    FROM fato_voos ANTI JOIN dim_data USING (data_id)
    UNION ALL
    SELECT 'empresa_id', empresa_id FROM fato_voos ANTI JOIN dim_empresa USING (empresa_id)
    UNION ALL
    SELECT 'aeroporto_origem_id', aeroporto_origem_id
    FROM fato_voos ANTI JOIN dim_aeroporto ON aeroporto_id = aeroporto_origem_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL

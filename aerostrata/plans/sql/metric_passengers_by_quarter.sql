SELECT ano, trimestre, sum(coalesce(passageiros, 0))::BIGINT AS total_passageiros
FROM fato_voos
JOIN dim_data USING (data_id)
GROUP BY ALL
ORDER BY ALL

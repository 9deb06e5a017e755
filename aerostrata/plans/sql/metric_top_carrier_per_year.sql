SELECT DISTINCT ON (ano)
    ano, nome_empresa, sum(coalesce(passageiros, 0))::BIGINT AS total_passageiros
FROM fato_voos
JOIN dim_data USING (data_id)
JOIN dim_empresa USING (empresa_id)
GROUP BY ano, nome_empresa
ORDER BY ano, total_passageiros DESC, nome_empresa NULLS LAST

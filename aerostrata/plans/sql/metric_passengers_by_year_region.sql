SELECT ano, regiao, sum(coalesce(passageiros, 0))::BIGINT AS total_passageiros
FROM fato_voos
JOIN dim_data USING (data_id)
JOIN dim_aeroporto ON aeroporto_id = aeroporto_origem_id
WHERE regexp_matches(regiao, '[^ ]')
GROUP BY ALL
ORDER BY ano, total_passageiros DESC, regiao

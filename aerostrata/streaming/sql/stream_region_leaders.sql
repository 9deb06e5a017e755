SELECT
    ano,
    regiao,
    sum(people)::BIGINT AS total_passageiros,
    first(nome_empresa ORDER BY people DESC, nome_empresa NULLS LAST) AS nome_empresa,
    max(people)::BIGINT AS leader_passageiros
FROM (
    SELECT ano, regiao, nome_empresa, sum(coalesce(passageiros, 0)) AS people
    FROM fato_voos
    JOIN dim_data USING (data_id)
    JOIN dim_empresa USING (empresa_id)
    JOIN dim_aeroporto ON aeroporto_id = aeroporto_origem_id
    WHERE regexp_matches(regiao, '[^ ]')
    GROUP BY ALL
)
GROUP BY ALL

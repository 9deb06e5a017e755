WITH totals AS (
    SELECT nome_empresa, sum(coalesce(passageiros, 0)) AS people, sum(quantidade_voos) AS take_offs
    FROM fato_voos
    JOIN dim_empresa USING (empresa_id)
    GROUP BY ALL
)
SELECT
    nome_empresa,
    CASE WHEN take_offs <> 0 THEN (people // take_offs)::BIGINT END AS media_passageiros_por_voo
FROM totals
ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST

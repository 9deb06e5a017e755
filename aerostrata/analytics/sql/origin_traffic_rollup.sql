SELECT
    (4 - bit_count(grouping(ano, nm_regiao_origem, sg_uf_origem, nm_municipio_origem)))::INT
        AS depth,
    ano, nm_regiao_origem, sg_uf_origem, nm_municipio_origem,
    count(*) AS registros,
    sum(passageiros)::BIGINT AS total_passageiros,
    fsum(carga_kg) AS total_carga_kg,
    count(DISTINCT id_empresa) AS carriers
FROM $staged_flights
GROUP BY ROLLUP (ano, nm_regiao_origem, sg_uf_origem, nm_municipio_origem)
HAVING registros > 0

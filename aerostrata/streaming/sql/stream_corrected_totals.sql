SELECT
    id_empresa,
    date_trunc('month', dt_referencia)::DATE AS month_start,
    count(*) AS registros,
    coalesce(sum(round_even(nr_passag_pagos, 0)), 0)::BIGINT AS total_passageiros,
    coalesce(fsum(kg_carga_paga), 0) AS total_carga_kg
FROM $latest_record_versions
WHERE dt_referencia IS NOT NULL
GROUP BY ALL

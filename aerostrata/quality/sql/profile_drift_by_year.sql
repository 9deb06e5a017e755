WITH years AS (
    SELECT
        year(dt_referencia)::INT AS ano,
        column_name,
        count(*) AS total_rows,
        count(*) - count(value) AS null_rows,
        avg(value) AS mean,
        stddev_samp(value) AS stddev
    FROM voos_silver
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        nr_decolagem, nr_passag_pagos, kg_carga_paga, nr_horas_voadas, km_distancia,
        nr_assentos_ofertados
    ))
    GROUP BY ALL
)
SELECT
    this.*,
    earlier.null_rows / earlier.total_rows AS previous_null_share,
    this.mean / nullif(earlier.mean, 0) AS mean_ratio
FROM years AS this
LEFT JOIN years AS earlier ON earlier.column_name = this.column_name AND earlier.ano = this.ano - 1

-- Adding zero times the other term makes a value null unless both are reported.
SELECT
    id_empresa,
    nr_ano_mes_referencia,
    count(*) AS registros,
    100 * sum(nr_rpk + 0 * nr_ask) / nullif(greatest(sum(nr_ask + 0 * nr_rpk), 0), 0)
        AS seat_load_pct,
    100 * sum(nr_rtk + 0 * nr_atk) / nullif(greatest(sum(nr_atk + 0 * nr_rtk), 0), 0)
        AS weight_load_pct,
    sum(lt_combustivel + 0 * nr_rtk) / nullif(greatest(sum(nr_rtk + 0 * lt_combustivel), 0), 0)
        AS litres_per_rtk
FROM $cleaned_flights
GROUP BY ALL

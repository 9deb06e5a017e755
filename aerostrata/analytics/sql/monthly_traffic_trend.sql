SELECT
    id_empresa,
    month_start,
    coalesce(passengers, 0) AS passageiros,
    lag(passageiros, 12) OVER series AS year_before,
    if(year_before > 0, 100 * (passageiros - year_before) / year_before, NULL) AS growth_pct,
    (sum(passageiros) OVER (series ROWS 11 PRECEDING))::BIGINT AS trailing_12
FROM $carrier_months
WINDOW series AS (PARTITION BY id_empresa ORDER BY month_start)

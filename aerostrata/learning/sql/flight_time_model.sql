SELECT
    id_empresa,
    count(*) AS n_records,
    regr_intercept(nr_horas_voadas, km_distancia) AS intercept_hours,
    regr_slope(nr_horas_voadas, km_distancia) AS hours_per_km,
    if(count(DISTINCT nr_horas_voadas) > 1, regr_r2(nr_horas_voadas, km_distancia), NULL)
        AS r_squared
FROM $usable_flights
WHERE nr_horas_voadas > 0 AND km_distancia > 0
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT km_distancia) > 1

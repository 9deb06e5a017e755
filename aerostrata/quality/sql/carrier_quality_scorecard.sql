SELECT id_empresa, year(dt_referencia)::INTEGER AS ano, count(*) AS registros,
       count(*) FILTER (missing_key) AS missing_key,
       count(*) FILTER (missing_carrier_name) AS missing_carrier_name,
       count(*) FILTER (missing_airport) AS missing_airport,
       count(*) FILTER (bad_period) AS bad_period,
       count(*) FILTER (bad_passengers) AS bad_passengers,
       count(*) FILTER (not_flown) AS not_flown,
       count(*) FILTER (is_sound) AS sound,
       100 * avg(is_sound::DOUBLE) AS sound_pct
FROM $record_faults
GROUP BY 1, 2

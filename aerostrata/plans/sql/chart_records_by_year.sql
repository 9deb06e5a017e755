SELECT nr_ano_referencia::INT AS nr_ano_referencia, count(*) AS len
FROM $identified_flights
GROUP BY 1
ORDER BY 1 NULLS FIRST

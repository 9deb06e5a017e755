SELECT nr_mes_referencia::INT AS nr_mes_referencia, count(*) AS len
FROM $identified_flights
GROUP BY 1
ORDER BY 1 NULLS FIRST

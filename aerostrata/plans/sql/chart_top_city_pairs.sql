SELECT nm_municipio_origem || ' -> ' || nm_municipio_destino AS rota, count(*) AS len
FROM $identified_flights
GROUP BY ALL
ORDER BY len DESC, rota NULLS LAST
LIMIT 10

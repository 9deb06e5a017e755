SELECT nm_municipio_destino, sum(passageiros)::BIGINT AS total_passageiros
FROM $routed_flights
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10

SELECT nm_empresa, count(*) AS len
FROM $identified_flights
GROUP BY ALL
ORDER BY len DESC, nm_empresa NULLS LAST
LIMIT 10

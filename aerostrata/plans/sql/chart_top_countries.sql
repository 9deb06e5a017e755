SELECT nm_pais, count(*) AS len
FROM $identified_flights
GROUP BY ALL
ORDER BY len DESC, nm_pais NULLS LAST
LIMIT 10

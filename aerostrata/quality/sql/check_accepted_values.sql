-- A staged season is one of the labels or null, so it never appears here.
WITH staged AS $staged_flights
SELECT 'trimestre' AS column_name, trimestre::VARCHAR AS value, count(*) AS n_records
FROM staged
WHERE trimestre NOT BETWEEN 1 AND 4
GROUP BY trimestre
UNION ALL
SELECT 'mes', mes::VARCHAR, count(*) FROM staged WHERE mes NOT BETWEEN 1 AND 12 GROUP BY mes

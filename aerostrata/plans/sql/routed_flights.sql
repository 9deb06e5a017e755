-- Staged records between known airports.
SELECT * FROM $staged_flights WHERE 0 NOT IN (id_aerodromo_origem, id_aerodromo_destino)

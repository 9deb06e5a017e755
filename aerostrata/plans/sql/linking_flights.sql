-- Staged records between two different known airports.
SELECT * FROM $routed_flights WHERE id_aerodromo_origem <> id_aerodromo_destino

SELECT COLUMNS('^id_aerodromo'), ano, total_voos, distancia_media_km
FROM $route_year_mart
WHERE least(total_voos, distancia_media_km) <= 0

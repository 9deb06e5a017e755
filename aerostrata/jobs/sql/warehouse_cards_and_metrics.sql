WITH star AS MATERIALIZED $star_schema_build,
fato_voos AS (SELECT data_id, empresa_id, aeroporto_origem_id, passageiros, quantidade_voos FROM star),
dim_data AS (SELECT DISTINCT data_id, ano, trimestre FROM star),
dim_empresa AS (SELECT DISTINCT empresa_id, nome_empresa FROM star),
dim_aeroporto AS (SELECT DISTINCT aeroporto_origem_id AS aeroporto_id, regiao FROM star)
SELECT 'dashboard_top_carriers_by_distance' AS dataset, nm_empresa AS label, NULL::INT AS ano,
    NULL::INT AS trimestre, media_distancia_km::DOUBLE AS value
FROM $dashboard_top_carriers_by_distance
UNION ALL SELECT 'dashboard_top_destination_cities', nm_municipio_destino, NULL, NULL, total_passageiros
FROM $dashboard_top_destination_cities
UNION ALL SELECT 'dashboard_cargo_by_carrier_year', nm_empresa, ano, NULL, total_carga_kg
FROM $dashboard_cargo_by_carrier_year
UNION ALL SELECT 'metric_top_carrier_per_year', nome_empresa, ano, NULL, total_passageiros
FROM $metric_top_carrier_per_year
UNION ALL SELECT 'metric_passengers_by_year_region', regiao, ano, NULL, total_passageiros
FROM $metric_passengers_by_year_region
UNION ALL SELECT 'metric_passengers_by_quarter', NULL, ano, trimestre, total_passageiros
FROM $metric_passengers_by_quarter
UNION ALL SELECT 'metric_passengers_per_flight', nome_empresa, NULL, NULL, media_passageiros_por_voo
FROM $metric_passengers_per_flight
UNION ALL SELECT 'metric_region_passenger_series', regiao, ano, NULL, total_passageiros
FROM $metric_region_passenger_series

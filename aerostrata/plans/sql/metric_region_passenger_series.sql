SELECT regiao, ano, total_passageiros FROM $metric_passengers_by_year_region ORDER BY regiao, ano

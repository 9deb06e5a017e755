"""Column names and types of the flight tables.

Column names match the Portuguese source files; see the README for a glossary.
"""

CARRIER_COLUMNS = ("id_empresa", "nm_empresa", "sg_empresa_iata", "nm_pais")
AIRPORT_COLUMNS = ("id_aerodromo", "nm_aerodromo", "nm_municipio", "sg_uf", "nm_regiao")
ORIGIN_COLUMNS = tuple(f"{name}_origem" for name in AIRPORT_COLUMNS)
DESTINATION_COLUMNS = tuple(f"{name}_destino" for name in AIRPORT_COLUMNS)
ROUTE = ("id_aerodromo_origem", "id_aerodromo_destino")

# Silver table schema, in column order.
SILVER_TYPES = {
    "id_basica": "string",
    "id_empresa": "int",
    "nm_empresa": "string",
    "sg_empresa_iata": "string",
    "nm_pais": "string",
    "id_aerodromo_origem": "int",
    "nm_aerodromo_origem": "string",
    "nm_municipio_origem": "string",
    "sg_uf_origem": "string",
    "nm_regiao_origem": "string",
    "id_aerodromo_destino": "int",
    "nm_aerodromo_destino": "string",
    "nm_municipio_destino": "string",
    "sg_uf_destino": "string",
    "nm_regiao_destino": "string",
    "dt_referencia": "date",
    "nr_ano_referencia": "int",
    "nr_trimestre_referencia": "int",
    "nr_mes_referencia": "int",
    "nr_decolagem": "int",
    "nr_passag_pagos": "double",
    "kg_carga_paga": "double",
    "nr_horas_voadas": "double",
    "km_distancia": "double",
    "nr_assentos_ofertados": "double",
}
SILVER_COLUMNS = tuple(SILVER_TYPES)

# Expected header of a delivered CSV file, in column order.
RAW_COLUMNS = (
    *SILVER_COLUMNS,
    "id_tipo_linha",
    "id_di",
    "cd_di",
    "id_arquivo",
    "nr_linha",
    "dt_sistema",
    "nr_voo",
    "nr_singular",
    "nr_chave",
    "nr_escala_destino",
    "nr_ano_mes_referencia",
    "nr_semestre_referencia",
    "nr_semana_referencia",
    "nr_dia_referencia",
    "nr_ano_partida_real",
    "nr_semestre_partida_real",
    "nr_trimestre_partida_real",
    "nr_passag_gratis",
    "lt_combustivel",
    "kg_payload",
    "kg_bagagem_livre",
    "kg_bagagem_excesso",
    "kg_carga_gratis",
    "kg_correio",
    "kg_peso",
    "nr_velocidade_media",
    "nr_pax_gratis_km",
    "nr_carga_paga_km",
    "nr_carga_gratis_km",
    "nr_correio_km",
    "nr_bagagem_paga_km",
    "nr_bagagem_gratis_km",
    "nr_ask",
    "nr_rpk",
    "nr_atk",
    "nr_rtk",
)

# Raw columns cast to numeric types during cleaning, in header order. The others remain strings.
NUMERIC_TYPES = {
    "id_empresa": "int",
    "id_aerodromo_origem": "smallint",
    "id_aerodromo_destino": "smallint",
    "nr_trimestre_referencia": "tinyint",
    "nr_mes_referencia": "smallint",
    "nr_decolagem": "tinyint",
    "kg_carga_paga": "double",
    "nr_horas_voadas": "double",
    "km_distancia": "double",
    "nr_assentos_ofertados": "double",
    "nr_voo": "smallint",
    "nr_escala_destino": "smallint",
    "nr_semestre_referencia": "smallint",
    "nr_semana_referencia": "tinyint",
    "nr_dia_referencia": "tinyint",
    "lt_combustivel": "double",
    "kg_payload": "double",
    "kg_bagagem_livre": "double",
    "kg_bagagem_excesso": "double",
    "kg_carga_gratis": "double",
    "kg_correio": "double",
    "kg_peso": "double",
    "nr_velocidade_media": "double",
    "nr_pax_gratis_km": "double",
    "nr_carga_paga_km": "double",
    "nr_carga_gratis_km": "double",
    "nr_correio_km": "double",
    "nr_bagagem_paga_km": "double",
    "nr_bagagem_gratis_km": "double",
    "nr_ask": "double",
    "nr_rpk": "double",
    "nr_atk": "double",
    "nr_rtk": "double",
}

# Numeric columns in which carriers may use a comma as the decimal separator.
DECIMAL_COMMA_COLUMNS = (
    "nr_decolagem",
    "kg_carga_paga",
    "nr_horas_voadas",
    "km_distancia",
    "nr_assentos_ofertados",
    "kg_payload",
    "nr_velocidade_media",
    "nr_carga_paga_km",
    "nr_bagagem_gratis_km",
)

# Silver columns in which an unparseable number becomes null instead of failing the load.
LENIENT_COLUMNS = ("nr_ano_referencia", "nr_passag_pagos")

# Numeric-looking code columns mapped to the ``nm_`` aliases they are also published under.
CODE_ALIASES = {
    "nr_ano_mes_referencia": "nm_ano_mes_referencia",
    "nr_chave": "nm_chave",
    "nr_singular": "nm_singular",
}

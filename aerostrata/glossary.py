"""Descriptions of the published tables and columns, used as catalog comments."""

_AIRPORT_DESCRIPTION_TEMPLATES = {
    "id_aerodromo": "Id of the {} airport; 0 if unknown",
    "nm_aerodromo": "Name of the {} airport",
    "nm_municipio": "City of the {} airport",
    "sg_uf": "State of the {} airport; null or blank abroad",
    "nm_regiao": "Region of the {} airport; null or blank abroad",
}

TABLE_DESCRIPTIONS = {
    "voos": "One typed row per delivered flight record, repeats included",
    "quarantine": "Delivered records that could not be loaded, with the reason",
    "rejected": "Typed records that were kept out of the silver table, with their fault",
    "stg_voos": "Flight records with both ids and a date, under business names",
    "mart_voos_por_empresa": "Traffic, mean distance and load factor per carrier and quarter",
    "mart_voos_por_rota": "Traffic, cargo and mean distance per directed route and year",
    "check_results": "The outcome of each data check in the latest run",
    "fato_voos": "One fact per staged flight record",
    "dim_data": "One row per day with flights",
    "dim_empresa": "One row per carrier",
    "dim_aeroporto": "One row per airport",
}

COLUMN_DESCRIPTIONS = {
    "id_basica": "Id of the flight record; meant to be unique, but corrections reuse it",
    "id_empresa": "Id of the carrier",
    "nm_empresa": "Name of the carrier as spelled on the record",
    "sg_empresa_iata": "Two-character code of the carrier",
    "nm_pais": "Home country of the carrier",
    **{
        f"{name}_origem": template.format("origin")
        for name, template in _AIRPORT_DESCRIPTION_TEMPLATES.items()
    },
    **{
        f"{name}_destino": template.format("destination")
        for name, template in _AIRPORT_DESCRIPTION_TEMPLATES.items()
    },
    "dt_referencia": "Day of the flight",
    "nr_ano_referencia": "Year as reported; null if unreadable",
    "nr_trimestre_referencia": "Quarter as reported",
    "nr_mes_referencia": "Month as reported",
    "nr_decolagem": "Take-offs",
    "nr_passag_pagos": "Paying passengers; null if unreadable",
    "kg_carga_paga": "Paid cargo in kg",
    "nr_horas_voadas": "Hours flown",
    "km_distancia": "Distance in km",
    "nr_assentos_ofertados": "Seats offered",
    "action": "What merges did to the record: kept, inserted or replaced",
    "merged_by": "The last batch of changes that wrote the record",
    "flight_period": "Year or month of the flight as a number; 0 if undated",
    "ano": "Year: as reported in staging and the marts, of the date in the star schema",
    "trimestre": "Quarter: as reported in staging and the marts, of the date in the star schema",
    "mes": "Month as reported",
    "quantidade_voos": "Take-offs; 0 if missing",
    "passageiros": "Paying passengers, rounded half to even; 0 if missing",
    "carga_kg": "Paid cargo in kg; 0 if missing",
    "horas_voadas": "Hours flown; 0 if missing",
    "distancia_km": "Distance in km; 0 if missing",
    "assentos_ofertados": "Seats offered; 0 if missing",
    "periodo_sazonal": "Travel season of the quarter; null unless that is 1 to 4",
    "registros": "Number of flight records",
    "total_voos": "Sum of take-offs",
    "total_passageiros": "Sum of paying passengers",
    "total_carga_kg": "Sum of paid cargo in kg",
    "total_horas_voadas": "Sum of hours flown",
    "total_assentos_ofertados": "Sum of seats offered",
    "media_distancia_km": "Mean distance in km, with missing distances as 0",
    "distancia_media_km": "Mean distance in km, with missing distances as 0",
    "taxa_ocupacao_pct": "Passengers per 100 seats; 0 without seats, and may exceed 100",
    "data_id": "Day of the flight as the number yyyyMMdd",
    "empresa_id": "Id of the carrier",
    "aeroporto_origem_id": "Id of the origin airport",
    "aeroporto_id": "Id of the airport",
    "nome_empresa": "Name of the carrier",
    "regiao": "Region of the airport",
}

"""Tests for cleaning, staging, marts, charts and metrics against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerostrata.analytics import dashboards
from aerostrata.plans import metrics
from aerostrata.plans.cleaning import clean_flights, latest_versions, raw_to_silver
from aerostrata.plans.marts import CARRIER_MART, ROUTE_MART
from aerostrata.plans.star import AIRPORTS, CARRIERS, DATES, FACTS, star_tables
from aerostrata.schemas import ROUTE, SILVER_TYPES
from aerostrata.sources.tables import SchemaError
from tests.comparison import assert_rows
from tests.records import FLIGHT, leg, raw, make_staged, table, values

_FACT_SCHEMA = "data_id long, empresa_id long, aeroporto_origem_id long, passageiros int, quantidade_voos int"


def test_raw_to_silver_converts_valid_record(spark):
    silver_df = raw_to_silver(raw(spark, {}))
    assert silver_df.dtypes == list(SILVER_TYPES.items())
    assert silver_df.first().asDict() == FLIGHT


def test_cleaning_drops_only_records_without_an_id(spark):
    raw_df = raw(
        spark, {}, {}, {"id_basica": None}, {"id_empresa": None}, {"dt_referencia": "?"}
    )
    assert values(clean_flights(raw_df), "dt_referencia") == [date(2024, 3, 7)] * 2 + [
        None
    ]


def test_cleaning_copies_codes_and_preserves_unknown_columns(spark):
    raw_df = raw(spark, {"nr_chave": "007"}).withColumn(
        "new.column", F.lit(" as sent ")
    )
    cleaned = clean_flights(raw_df).first()
    assert cleaned.nr_chave == cleaned.nm_chave == "007"
    assert cleaned["new.column"] == " as sent "


def test_cleaning_reports_missing_column(spark):
    with pytest.raises(SchemaError, match="km_distancia"):
        clean_flights(raw(spark, {}).drop("km_distancia"))
    with pytest.raises(SchemaError, match="dt_sistema"):
        latest_versions(raw(spark, {}).drop("dt_sistema"))


def test_only_year_and_passengers_are_parsed_leniently(spark):
    overrides = {
        "nr_ano_referencia": "2020.0",
        "nr_passag_pagos": "12,5",
        "kg_carga_paga": "12,5",
    }
    assert values(raw_to_silver(raw(spark, overrides)), *overrides) == [
        (None, None, 12.5)
    ]
    with pytest.raises(PySparkException, match="id_aerodromo_origem .* 40000"):
        raw_to_silver(raw(spark, {"id_aerodromo_origem": "40000"})).collect()


@pytest.mark.parametrize("step", [1, -1])
def test_latest_versions_selects_whole_row_regardless_of_input_order(spark, step):
    versions = [
        {"dt_sistema": None, "nm_empresa": "Z"},
        {"dt_sistema": "2025-01-01", "nm_empresa": "Y"},
        {"dt_sistema": "2025-02-01", "nm_empresa": "A"},
        {"dt_sistema": "2025-02-01", "nm_empresa": "B", "kg_carga_paga": None},
    ]
    latest_df = latest_versions(raw(spark, *versions[::step]))
    assert values(latest_df, "nm_empresa", "kg_carga_paga", "deliveries") == [
        ("B", None, 4)
    ]


def test_staging_keeps_reported_periods_and_fills_null_measures_with_zero(spark):
    overrides = {
        "nr_ano_referencia": 1999,
        "nr_trimestre_referencia": 5,
        "nr_passag_pagos": None,
    }
    df = make_staged(
        spark,
        overrides,
        {"dt_referencia": None},
        {"id_basica": None},
        {"id_empresa": None},
    )
    actual = values(df, "ano", "trimestre", "periodo_sazonal", "passageiros")
    assert actual == [(1999, 5, None, 0)]


def test_carrier_mart_rounds_per_record_and_treats_null_distance_as_zero(spark):
    inputs = [(100, 2.5), (None, 3.5), (201, 0.5)]
    df = make_staged(
        spark, *({"km_distancia": km, "nr_passag_pagos": n} for km, n in inputs)
    )
    mart_df = CARRIER_MART.build(df)
    measures = (
        "registros",
        "total_passageiros",
        "media_distancia_km",
        "taxa_ocupacao_pct",
    )
    actual = values(mart_df, *measures)
    assert actual == [(3, 6, Decimal("100.33"), Decimal("1.33"))]


def test_carrier_mart_groups_name_variants_and_nulls_separately(spark):
    names = ["Um", "UM", "Um ", None, None]
    mart_df = CARRIER_MART.build(
        make_staged(spark, *({"nm_empresa": name} for name in names))
    )
    assert dict(values(mart_df, "nm_empresa", "registros")) == {
        "Um": 1,
        "UM": 1,
        "Um ": 1,
        None: 2,
    }


def test_route_mart_is_directed_and_requires_both_airports(spark):
    df = make_staged(
        spark, leg(1, 2), leg(1, 2), leg(2, 1), leg(3, 3), leg(0, 2), leg(1, None)
    )
    mart_df = ROUTE_MART.build(df).select(*ROUTE, "registros")
    assert_rows(mart_df, [(1, 2, 2), (2, 1, 1), (3, 3, 1)])


def test_star_dimensions_have_one_row_per_id(spark):
    conflicting = leg(
        20, None, nm_empresa="Outra", nm_regiao_origem="Sul", nr_ano_referencia=1999
    )
    tables = star_tables(make_staged(spark, {}, conflicting))
    assert tables[FACTS].count() == 2
    assert_rows(tables[DATES], [(20240307, 2024, 1)])
    assert_rows(tables[CARRIERS], [(1, "Outra")])
    assert_rows(tables[AIRPORTS], [(10, "SUDESTE"), (20, "Sul")])


def test_top_carrier_groups_by_name_and_breaks_ties(spark):
    passengers = {1: 3, 2: 4, 3: 7, 4: 7, 99: 50}
    facts_df = table(
        spark,
        _FACT_SCHEMA,
        [(1, carrier, 1, n, 1) for carrier, n in passengers.items()],
    )
    dates_df = table(spark, "data_id long, ano int, trimestre int", [(1, 2024, 1)])
    carriers_df = table(
        spark, "empresa_id long, nome_empresa string", enumerate([*"BBC", None], 1)
    )
    assert values(metrics.top_carrier_per_year(facts_df, dates_df, carriers_df)) == [
        (2024, "B", 7)
    ]


def test_passengers_per_flight_truncates_unless_fractional(spark):
    facts_df = table(
        spark, _FACT_SCHEMA, [(1, 1, 1, 7, 2), (1, 2, 1, -7, 2), (1, 3, 1, 7, None)]
    )
    carriers_df = table(
        spark, "empresa_id long, nome_empresa string", enumerate("ABC", 1)
    )
    assert values(metrics.passengers_per_flight(facts_df, carriers_df)) == [
        ("C", None),
        ("A", 3),
        ("B", -3),
    ]
    assert values(
        metrics.passengers_per_flight(facts_df, carriers_df, fractional=True)
    )[1] == ("A", 3.5)


def test_region_metrics_drop_blank_regions_but_keep_tabs(spark):
    region_names = [None, "", " ", "\t", "S"]
    airports_df = table(
        spark, "aeroporto_id long, regiao string", enumerate(region_names)
    )
    facts_df = table(
        spark, _FACT_SCHEMA, [(1, 1, airport, airport, 1) for airport in range(5)]
    )
    dates_df = table(spark, "data_id long, ano int, trimestre int", [(1, 2024, 1)])
    regions_df = metrics.passengers_by_year_region(facts_df, dates_df, airports_df)
    assert values(regions_df) == [(2024, "S", 4), (2024, "\t", 3)]


def test_top_carriers_by_distance_weights_quarters_by_record_count(spark):
    long_haul = {"nr_trimestre_referencia": 2, "km_distancia": 2000}
    mart_df = CARRIER_MART.build(make_staged(spark, {}, {}, {}, long_haul))
    assert values(
        dashboards.top_carriers_by_distance(mart_df), "media_distancia_km"
    ) == [1100]


def test_cargo_by_carrier_year_keeps_top_carrier_with_null_name(spark):
    others = [{"nm_empresa": name} for name in "ABCDEFGHIJK"]
    mart_df = CARRIER_MART.build(
        make_staged(spark, {"nm_empresa": None, "kg_carga_paga": 900}, *others)
    )
    assert set(values(dashboards.cargo_by_carrier_year(mart_df), "nm_empresa")) == {
        None,
        *"ABCDEFGHI",
    }

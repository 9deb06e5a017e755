"""Test data quality listings, audits and aggregates on small, hand-calculated examples."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from aerostrata.analytics.dashboards import top_destination_cities
from aerostrata.functions.parsing import try_parse_date, detect_date_format
from aerostrata.jobs.increments import find_changed_route_years
from aerostrata.jobs.maintenance import reconcile_daily_counts
from aerostrata.network.connections import find_one_stop_pairs
from aerostrata.plans.cleaning import clean_flights, raw_to_silver
from aerostrata.plans.marts import ROUTE_MART
from aerostrata.plans.metrics import passengers_by_quarter, region_passenger_series
from aerostrata.plans.star import AIRPORTS, DATES, FACTS, star_tables
from aerostrata.quality.audits import count_cast_losses
from aerostrata.quality.listings import (
    find_inconsistent_periods,
    find_inconsistent_traffic_units,
    null_rows,
)
from aerostrata.schemas import NUMERIC_TYPES
from tests.comparison import assert_rows
from tests.records import leg, record_on, raw, silver, make_staged, table, values

_DAY = date(2024, 3, 7)


@pytest.fixture(scope="module")
def one_junk_value_each(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("junk") / "raw")
    records = [{"id_basica": column, column: "1.234,5"} for column in NUMERIC_TYPES]
    raw(spark, *records).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("column", NUMERIC_TYPES)
def test_raw_to_silver_raises_on_malformed_numeric_value(one_junk_value_each, column):
    raw_df = one_junk_value_each.filter(f"id_basica = '{column}'")
    with pytest.raises(PySparkException, match=f"{column} holds a value"):
        raw_to_silver(raw_df).collect()


def test_malformed_record_with_null_id_is_dropped_without_error(spark):
    assert (
        raw_to_silver(raw(spark, {}, {"id_basica": None, "kg_payload": "?"})).count()
        == 1
    )


def test_date_parsing_uses_first_format_that_yields_valid_date(spark):
    formats = ["yyyy-M-d", "d/M/yyyy", "MM/dd/yyyy", "d MMM yyyy"]
    expected = [
        ("2025-3-7", "yyyy-M-d", date(2025, 3, 7)),
        ("03/04/2025", "d/M/yyyy", date(2025, 4, 3)),
        ("03/14/2025", "MM/dd/yyyy", date(2025, 3, 14)),
        ("7 Mar 2025", "d MMM yyyy", date(2025, 3, 7)),
    ]
    unparseable = [
        "3/14/2025",
        "30/2/2025",
        "1/1/0000",
        "1/1/25",
        "2025",
        "1/1/2025\n",
        "",
        None,
    ]
    expected += [(text, None, None) for text in unparseable]
    input_df = table(spark, "t string", [row[:1] for row in expected])
    parsed_df = input_df.selectExpr(
        "t", detect_date_format("t", formats), try_parse_date("t", formats)
    )
    assert_rows(parsed_df, expected)


def test_count_cast_losses(spark):
    malformed = {"nr_passag_pagos": "12,5", "dt_referencia": "2025"}
    records = [
        malformed,
        {"id_empresa": "2", "nr_passag_pagos": "12,5"},
        {**malformed, "id_basica": None},
    ]
    losses_df = count_cast_losses(raw(spark, *records, {"nr_ano_referencia": None}))
    assert_rows(
        losses_df, [("nr_passag_pagos", "12,5", 2, 2), ("dt_referencia", "2025", 1, 1)]
    )


def test_null_rows(spark):
    silver_df = silver(
        spark, {}, {"dt_referencia": None}, {"nr_trimestre_referencia": None}
    )
    staging_nulls = [
        ("staging", column, "r1", 1, _DAY)
        for column in ("trimestre", "periodo_sazonal")
    ]
    assert_rows(
        null_rows(silver_df),
        [("silver", "dt_referencia", "r1", 1, None), *staging_nulls],
    )


def test_inconsistent_periods(spark):
    inconsistent_record = {
        "nr_ano_referencia": 2023,
        "nr_mes_referencia": 4,
        "nr_trimestre_referencia": None,
    }
    expected = [("r1", 1, _DAY, "ano", 2023, 2024), ("r1", 1, _DAY, "mes", 4, 3)]
    assert_rows(
        find_inconsistent_periods(make_staged(spark, {}, inconsistent_record)), expected
    )


def test_inconsistent_traffic_units(spark):
    # Expected ASK is 800 km * 150 seats = 120,000, so the tolerance (1 + 1%) is 1,201.
    filings = [
        {"nr_ask": "121201", "nr_rpk": "80000", "nr_atk": "5"},
        {"nr_ask": "121202", "nr_rpk": "1", "nr_passag_pagos": "12,5"},
        {"nr_rtk": "0", "kg_peso": "-2000"},
    ]
    inconsistent_df = find_inconsistent_traffic_units(
        clean_flights(raw(spark, *filings))
    )
    expected = [("nr_ask", 121_202.0, 120_000.0), ("nr_rtk", 0.0, -1_600.0)]
    assert_rows(inconsistent_df.select("column_name", "filed", "expected"), expected)


def test_changed_route_years(spark):
    before_df = make_staged(spark, {}, leg(1, 2), leg(3, 4))
    renamed = {"nm_aerodromo_origem": "Renamed"}
    after_df = make_staged(spark, renamed, leg(1, 2, nr_passag_pagos=7), leg(4, 3))
    assert_rows(
        find_changed_route_years(
            ROUTE_MART.build(before_df), ROUTE_MART.build(after_df)
        ),
        [
            (1, 2, 2024, 1, 1, 100, 7),
            (3, 4, 2024, 1, 0, 100, 0),
            (4, 3, 2024, 0, 1, 0, 100),
        ],
    )


def test_reconcile_daily_counts(spark):
    undated = {"dt_referencia": None}
    input_dfs = (
        silver(spark, {}, undated),
        silver(spark, {}, {}),
        silver(spark, {}, {}, {}, undated),
    )
    assert_rows(
        reconcile_daily_counts(*input_dfs),
        [(_DAY, 1, 2, 3, True), (None, 1, 0, 1, False)],
    )


def test_passengers_by_quarter_region_and_city(spark):
    staged_df = make_staged(
        spark,
        record_on("2024-04-01", nm_regiao_origem="NORTE", nr_passag_pagos=5),
        record_on(
            "2023-12-31", nm_regiao_origem="NORTE", nm_municipio_destino="Vila Alta"
        ),
        record_on(
            "2024-06-30",
            nm_regiao_origem=" ",
            id_aerodromo_origem=3,
            nr_passag_pagos=95,
        ),
    )
    tables = star_tables(staged_df)
    facts_df, dates_df = tables[FACTS], tables[DATES]
    assert values(passengers_by_quarter(facts_df, dates_df)) == [
        (2023, 4, 100),
        (2024, 2, 100),
    ]
    series_df = region_passenger_series(facts_df, dates_df, tables[AIRPORTS])
    assert values(series_df) == [("NORTE", 2023, 100), ("NORTE", 2024, 5)]
    cities_df = top_destination_cities(ROUTE_MART.build(staged_df))
    assert values(cities_df) == [("Porto Vinte", 100), ("Vila Alta", 100)]


def test_one_stop_pairs(spark):
    legs = [
        # Carrier 1 connects 1 to 9 via 5 twice; one connection crosses the year boundary.
        (1, "2023-12-31", 1, 5),
        (1, "2023-12-31", 1, 5),
        (1, "2023-12-31", 5, 9),
        (1, "2024-01-01", 5, 9),
        (1, "2024-01-02", 5, 9),
        (1, "2023-12-31", 5, 1),
        # Carrier 2 connects 1 to 9 via 3 once. It also reaches 8, but 1 to 8 has a nonstop flight.
        (2, "2023-03-02", 1, 3),
        (2, "2023-03-03", 3, 9),
        (2, "2023-03-03", 3, 8),
        (3, "2023-07-01", 1, 8),
        (3, "2024-07-01", 1, 9),
    ]
    records = [
        record_on(day, id_empresa=carrier, **leg(src, dst))
        for carrier, day, src, dst in legs
    ]
    assert values(find_one_stop_pairs(silver(spark, *records))) == [
        (2023, 1, 9, 3, 2, 2, 5)
    ]

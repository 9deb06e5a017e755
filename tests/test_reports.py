"""Test the reports and audits against hand-calculated results."""

from datetime import date

from aerostrata.analytics import airports, carriers, routes
from aerostrata.quality import audits
from tests.comparison import assert_rows
from tests.records import leg, record_on, raw, silver, make_staged


def passenger_record(passengers: float | None, carrier: int = 1, **overrides) -> dict:
    return {"nr_passag_pagos": passengers, "id_empresa": carrier, **overrides}


def test_tied_carriers_rank_equally_and_empty_market_has_null_share(spark):
    invalid_record = passenger_record(-5, nr_ano_referencia=None)
    staged_df = make_staged(
        spark,
        passenger_record(40, 1),
        passenger_record(40, 2),
        passenger_record(20, 3),
        invalid_record,
    )
    assert_rows(
        carriers.compute_market_shares(staged_df),
        [
            (2024, 1, 40, 40.0, 1),
            (2024, 2, 40, 40.0, 1),
            (2024, 3, 20, 20.0, 3),
            (None, 1, -5, None, 1),
        ],
    )


def test_missing_months_are_zero_filled_in_trend_and_reported_as_gap(spark):
    staged_df = make_staged(
        spark,
        record_on("2023-01-31"),
        record_on("2024-01-01", **passenger_record(150)),
        record_on("2024-02-01"),
    )
    assert_rows(
        carriers.compute_monthly_trend(staged_df).drop("id_empresa"),
        [
            (date(2023, 1, 1), 100, None, None, 100),
            *((date(2023, month, 1), 0, None, None, 100) for month in range(2, 13)),
            (date(2024, 1, 1), 150, 100, 50.0, 150),
            (date(2024, 2, 1), 100, 0, None, 250),
        ],
    )
    assert_rows(
        carriers.find_reporting_gaps(staged_df),
        [(1, date(2023, 2, 1), date(2023, 12, 1), 11)],
    )


def test_reused_carrier_name_starts_new_history_period(spark):
    names = [(1, "A"), (2, None), (3, "A"), (4, "A"), (4, "B"), (9, "A")]
    staged_df = make_staged(
        spark, *(record_on(f"2024-01-0{day}", nm_empresa=name) for day, name in names)
    )
    first, second, third = (date(2024, 1, day) for day in (1, 4, 9))
    assert_rows(
        carriers.build_name_history(staged_df),
        [
            (1, 1, "A", first, second),
            (1, 2, "B", second, third),
            (1, 3, "A", third, None),
        ],
    )


def test_annual_load_factor_includes_records_with_invalid_quarter(spark):
    null_seats_record = record_on("2024-05-01", nr_assentos_ofertados=None)
    staged_df = make_staged(
        spark,
        passenger_record(75),
        null_seats_record,
        passenger_record(5, nr_trimestre_referencia=7),
    )
    assert_rows(
        carriers.compute_seasonal_load_factor(staged_df),
        [(1, 2024, 50, 0, None, None, 60)],
    )


def test_capacity_ratio_excludes_records_missing_numerator_or_denominator(spark):
    raw_df = raw(
        spark, {"nr_rpk": "30", "nr_ask": "60", "nr_rtk": "4"}, {"nr_ask": "900"}
    )
    assert_rows(
        carriers.compute_capacity_and_fuel_metrics(raw_df),
        [(1, None, 2, 50.0, None, None)],
    )


def test_airport_master_resolves_each_attribute_independently(spark):
    variants = [("B", None), ("B", None), ("A", "Y"), ("C", "X")]
    records = [
        leg(10, 0, nm_aerodromo_origem=name, sg_uf_origem=uf) for name, uf in variants
    ]
    master_df = airports.build_airport_master(make_staged(spark, *records))
    assert_rows(master_df, [(10, "B", "São Dez", "X", "SUDESTE", 4, 3)])


def test_circular_flight_counts_as_departure_and_arrival(spark):
    staged_df = make_staged(
        spark, leg(1, 1), leg(None, 1, **passenger_record(7, carrier=2))
    )
    assert_rows(
        airports.compute_throughput(staged_df), [(1, 2024, 1, 2, 100, 107, 1500.0, 2)]
    )


def test_rollup_depth_distinguishes_null_key_from_subtotal(spark):
    null_region_record = {"id_empresa": 2, "nm_regiao_origem": None}
    rollup_df = airports.rollup_origin_traffic(
        make_staged(spark, {}, {}, null_region_record)
    ).filter("depth <= 2")
    assert_rows(
        rollup_df.select("depth", "nm_regiao_origem", "registros", "carriers"),
        [(0, None, 3, 2), (1, None, 3, 2), (2, None, 1, 1), (2, "SUDESTE", 2, 1)],
    )


def test_region_flows_group_blank_regions_as_international(spark):
    staged_df = make_staged(
        spark, {}, *({"nm_regiao_destino": blank} for blank in ("", " ", None))
    )
    assert_rows(
        airports.compute_region_flows(staged_df).drop("ano", "regiao_origem"),
        [("SUL", 1, 100, 25.0), (None, 3, 300, 75.0)],
    )


def test_market_concentration_excludes_carriers_without_passengers(spark):
    staged_df = make_staged(
        spark,
        passenger_record(40, 3),
        passenger_record(40, 2),
        passenger_record(20, 4),
        passenger_record(-9, 1),
    )
    assert_rows(
        routes.compute_market_concentration(staged_df),
        [(10, 20, 2024, 3, 100, 2, 40.0, 3600.0)],
    )


def test_busiest_route_shares_are_relative_to_network_total(spark):
    staged_df = make_staged(
        spark, leg(4, 1), leg(2, 9), leg(2, 8), leg(5, 1, **passenger_record(200))
    )
    assert_rows(
        routes.get_busiest_routes(staged_df).drop("id_empresa", "ano"),
        [(1, 5, 1, 200, 40.0), (2, 2, 8, 100, 20.0), (3, 2, 9, 100, 20.0)],
    )


def test_direction_imbalance_is_relative_to_lower_airport_id(spark):
    staged_df = make_staged(
        spark, leg(2, 1), leg(2, 1), leg(2, 1), leg(1, 2), leg(3, 3)
    )
    assert_rows(
        routes.compute_direction_imbalance(staged_df),
        [(2024, 1, 2, 100, 300, 500.0, 1500.0, -0.5)],
    )


def test_route_closes_in_first_inactive_year_and_can_reopen(spark):
    staged_df = make_staged(
        spark, *(record_on(f"{year}-06-01") for year in (2019, 2020, 2020, 2023))
    )
    assert_rows(
        routes.count_openings_and_closures(staged_df).drop("id_empresa"),
        [(2019, 1, 0, 0), (2020, 0, 1, 0), (2021, 0, 0, 1), (2023, 1, 0, 0)],
    )


def test_network_overlap_ignores_direction(spark):
    competitor_legs = [leg(2, 1, id_empresa=2), leg(5, 6, id_empresa=3)]
    staged_df = make_staged(spark, leg(1, 2), leg(2, 1), leg(1, 3), *competitor_legs)
    assert_rows(routes.compute_network_overlap(staged_df), [(2024, 1, 2, 2, 1, 1, 0.5)])


def test_dropped_record_is_counted_under_first_reason_only(spark):
    null_id_record = {
        "id_basica": None,
        "dt_referencia": None,
        "id_aerodromo_origem": "junk",
    }
    raw_df = raw(
        spark,
        {},
        null_id_record,
        {"dt_referencia": "2025"},
        {"id_aerodromo_destino": "00"},
    )
    assert_rows(audits.reconcile_layers(raw_df), [(None, 4, 1, 3, 1, 2, 1, 1)])


def test_period_reconciliation_shows_passenger_difference_for_misreported_quarter(
    spark,
):
    staged_df = make_staged(
        spark, {}, passenger_record(7, nr_trimestre_referencia=None)
    )
    assert_rows(
        audits.reconcile_periods(staged_df),
        [(2024, 1, 1, 2, 100, 107, -7), (2024, None, 1, 0, 7, 0, 7)],
    )


def test_filing_delays_can_be_negative_and_require_both_dates(spark):
    timestamps = ["2024-03-06 23:59:59", "2024-03-17", "2024-3-20 08:00:00", None]
    delays_df = audits.filing_delays(
        raw(spark, *({"dt_sistema": ts} for ts in timestamps))
    )
    assert_rows(delays_df, [(1, 2, -1, 10, 10)])

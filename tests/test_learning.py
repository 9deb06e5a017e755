"""Tests that fitted models outperform simple baselines on holdout data without target leakage."""

import random
from datetime import date

import numpy as np
import pytest

from aerostrata.learning.anomalies import score_records
from aerostrata.learning.closures import score_closure_risk
from aerostrata.learning.flight_time import fit_flight_times
from aerostrata.learning.forecast import forecast_passengers
from aerostrata.learning.imputation import impute_passengers
from aerostrata.learning.route_kinds import cluster_routes, segment_routes
from aerostrata.plans.staging import read_staged, read_usable_silver
from aerostrata.schemas import ROUTE
from aerostrata.sql_specs import expand_specs
from tests.comparison import assert_rows, fetch
from tests.records import leg, record_on, silver, make_staged, values

_HOLDOUT_DATE = date(2023, 1, 1)


def area_under_curve(scores, labels) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * n_negative)


def test_imputation_beats_global_load_factor_baseline(spark, sample_dir):
    baseline_sql = """SELECT sum(nr_passag_pagos) / sum(nr_assentos_ofertados) FROM $usable_flights
        WHERE nr_assentos_ofertados > 0 AND nr_passag_pagos >= 0 AND year(dt_referencia) < 2023"""
    ((load_factor,),) = fetch(sample_dir, expand_specs(baseline_sql))
    pdf = impute_passengers(
        read_usable_silver(spark, sample_dir), _HOLDOUT_DATE
    ).toPandas()
    assert pdf.estimate.between(0, pdf.nr_assentos_ofertados).all()
    labeled = pdf[pdf.nr_passag_pagos >= 0]
    mae = (labeled.estimate - labeled.nr_passag_pagos).abs().mean()
    assert (
        mae
        <= 0.9
        * (load_factor * labeled.nr_assentos_ofertados - labeled.nr_passag_pagos)
        .abs()
        .mean()
    )


def test_imputation_ignores_holdout_labels_and_handles_unseen_keys(spark):
    history = [
        record_on("2020-01-01", nr_passag_pagos=75),
        record_on("2020-01-01", nr_passag_pagos=-9),
    ]
    to_impute = [
        record_on("2020-01-01", nr_passag_pagos=None),
        {"nr_passag_pagos": 5_000},
        leg(None, 0, id_empresa=9, nr_passag_pagos=0),
    ]
    silver_df = silver(spark, *history, *to_impute, {"nr_assentos_ofertados": 0})
    imputed_df = impute_passengers(silver_df, _HOLDOUT_DATE)
    assert values(imputed_df, "estimate") == pytest.approx([75] * 3)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_dir):
    baseline_sql = """SELECT id_empresa, month(dt_referencia), sum(passageiros) FROM $staged_flights
        WHERE year(dt_referencia) = 2023 GROUP BY ALL"""
    last_year = {
        row[:2]: row[2] for row in fetch(sample_dir, expand_specs(baseline_sql))
    }
    staged_df = read_staged(spark, sample_dir)
    rows = values(forecast_passengers(staged_df, 2024))
    assert len(rows) == 12 * len({carrier for carrier, _ in last_year})
    assert all(0 <= forecast < np.inf for *_, forecast in rows)
    model_error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    naive_error = sum(
        abs(actual - last_year.get((carrier, day.month), 0))
        for carrier, day, actual, _ in rows
    )
    assert model_error <= 0.95 * naive_error
    history_only_df = forecast_passengers(
        staged_df.where("year(dt_referencia) < 2024"), 2024
    )
    assert_rows(
        history_only_df,
        [(carrier, day, 0, forecast) for carrier, day, _, forecast in rows],
    )


def test_forecast_extrapolates_trend_and_seasonality(spark):
    history = [
        record_on(f"{year}-{month:02d}-01", nr_passag_pagos=2 ** (year - 2020) * month)
        for year in range(2020, 2024)
        for month in range(1, 13)
    ]
    inactive = record_on("2021-01-01", id_empresa=2, nr_passag_pagos=None)
    df = forecast_passengers(make_staged(spark, *history, inactive), 2024).sort(
        "month_start"
    )
    assert values(df, "forecast") == pytest.approx(
        [16 * month for month in range(1, 13)]
    )


def test_forecast_trains_on_full_history(spark):
    traffic = [(2001, 2, 10), (2002, 2, 30), (2023, 1, 100)]
    history = [
        record_on(f"{year}-12-01", id_empresa=carrier, nr_passag_pagos=count)
        for year, carrier, count in traffic
    ]
    december_df = forecast_passengers(make_staged(spark, *history), 2024).where(
        "month(month_start) = 12"
    )
    assert values(december_df, "forecast") == pytest.approx([300])


def test_closure_risk_beats_record_count_baseline_without_leakage(spark, sample_dir):
    staged_df = read_staged(spark, sample_dir)
    keys = ["id_empresa", *ROUTE]
    pdf = score_closure_risk(staged_df, 2023).sort(*keys).toPandas()
    assert pdf.risk.between(0, 1).all()
    assert area_under_curve(pdf.risk, pdf.closed) > area_under_curve(
        -pdf.registros, pdf.closed
    )
    history_only_pdf = (
        score_closure_risk(staged_df.where("year(dt_referencia) < 2024"), 2023)
        .sort(*keys)
        .toPandas()
    )
    assert history_only_pdf.closed.all() and np.allclose(
        history_only_pdf.risk, pdf.risk, rtol=0, atol=1e-6
    )


def test_closure_risk_defaults_to_one_half_without_history(spark):
    records = [
        record_on("2023-05-01"),
        record_on("2024-05-01"),
        record_on("2023-05-01", **leg(20, 10)),
    ]
    risk_df = score_closure_risk(
        make_staged(spark, *records, record_on("2023-05-01", **leg(3, 3))), 2023
    )
    assert_rows(risk_df, [(1, 10, 20, 1, False, 0.5), (1, 20, 10, 1, True, 0.5)])


def test_route_clusters_have_lower_inertia_than_single_feature_bins(spark, sample_dir):
    pdf = cluster_routes(spark, sample_dir).toPandas()
    points = np.log1p(
        pdf[["registros", "mean_km", "mean_passageiros", "mean_carga_kg"]].values
    )
    points, labels = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), pdf.cluster.values
    clusters = [points[labels == label] for label in range(6)]

    def inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert set(labels) == set(range(6))
    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) == labels).mean() >= 0.95
    for feature in points.T:
        assert inertia(clusters) <= inertia(
            np.array_split(points[feature.argsort()], 6)
        )


def test_segment_routes_handles_few_routes_and_identical_features(spark):
    dirty_record = leg(1, 2, nr_passag_pagos=-5, kg_carga_paga=None)
    single_route_df = segment_routes(
        silver(spark, dirty_record, leg(1, 3, km_distancia=0))
    )
    assert values(single_route_df) == [(1, 2, 1, 800, 0, 0, 0)]
    routes_df = segment_routes(silver(spark, dirty_record, leg(3, 4), {}))
    first, second, third = values(routes_df.sort(*ROUTE), "cluster")
    assert first != second == third


def test_fit_flight_times_matches_least_squares(spark):
    km = np.arange(1, 31) * 100.0
    hours = 0.4 + km / 800 + np.random.default_rng(6).uniform(0, 0.2, len(km))
    points = [*zip(km, hours), (0, 9), (9, None)]
    records = [{"km_distancia": d, "nr_horas_voadas": h} for d, h in points]
    constant_hours = [
        {"id_empresa": 2, "km_distancia": d, "nr_horas_voadas": 0.1} for d in km
    ]
    constant_km = [
        {"id_empresa": 3, "km_distancia": 0.1, "nr_horas_voadas": h} for h in hours
    ]
    slope, intercept = np.polyfit(km, hours, 1)
    assert_rows(
        fit_flight_times(
            make_staged(spark, *records, *constant_hours, *constant_km).repartition(7)
        ),
        [
            (1, 30, intercept, slope, np.corrcoef(km, hours)[0, 1] ** 2),
            (2, 30, 0.1, 0.0, None),
        ],
    )


def test_fit_flight_times_does_not_treat_rounding_error_as_variance(spark):
    df = spark.range(0, 10_007, 1, 4).selectExpr(
        "id % 200 AS id_empresa", "id + 1D AS varied"
    )
    constant = "0.1D + id_empresa * 7.31D"
    constant_km_df = df.selectExpr(
        "*", f"{constant} AS distancia_km", "varied AS horas_voadas"
    )
    constant_hours_df = df.selectExpr(
        "*", "varied AS distancia_km", f"{constant} AS horas_voadas"
    )
    assert fit_flight_times(constant_km_df).isEmpty()
    assert values(fit_flight_times(constant_hours_df), "r_squared") == [None] * 200


def test_injected_anomalies_are_flagged_with_reason(spark):
    rng = random.Random(9)
    normal = [
        {
            "nr_horas_voadas": rng.uniform(1.3, 1.7),
            "nr_passag_pagos": rng.randrange(90, 140),
        }
        for _ in range(300)
    ]
    long_haul = [leg(1, 2, km_distancia=9_000, nr_horas_voadas=11)] * 5
    incomplete = {"nr_horas_voadas": None, "nr_assentos_ofertados": None}
    benign = [{"id_empresa": 7}, incomplete, leg(None, 0)]
    anomalies = [
        {"id_basica": "hours_per_km", "nr_horas_voadas": 90},
        {"id_basica": "passengers_per_seat", "nr_passag_pagos": 900},
        {"id_basica": "cargo", "kg_carga_paga": -500},
        {"id_basica": "distance", "km_distancia": 0},
    ]
    silver_df = silver(spark, *normal, *long_haul, *benign, *anomalies)
    scores = score_records(silver_df).collect()
    assert len(scores) == silver_df.count() and all(
        0 <= row.score < np.inf for row in scores
    )
    flagged = sorted((row.id_basica, row.reason) for row in scores if row.implausible)
    assert flagged == sorted((anomaly["id_basica"],) * 2 for anomaly in anomalies)

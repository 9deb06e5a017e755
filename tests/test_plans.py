"""Test physical plan properties that affect query performance on a large cluster."""

import re

import pytest

from aerostrata.analytics.routes import top_routes_per_carrier
from aerostrata.plans.cleaning import clean_flights, latest_record_versions
from aerostrata.plans.marts import MARTS, ROUTE_MART
from aerostrata.plans.staging import read_staged
from aerostrata.queries import find_queries
from aerostrata.session import session_settings
from aerostrata.sources.tables import RAW_FLIGHTS, read_table
from tests.comparison import explain_plan

# Modules whose queries build a single lazy plan without materializing intermediate results.
_LAZY_MODULES = (
    "analytics.airports",
    "analytics.carriers",
    "plans.charts",
    "plans.metrics",
    "quality.audits",
    "quality.deliveries",
    "quality.listings",
    "quality.suite",
)
_LAZY_QUERIES = [
    q for q in find_queries().values() if q.__module__.endswith(_LAZY_MODULES)
]


@pytest.mark.parametrize("query", _LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(spark, rough_dir, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = explain_plan(query(spark, rough_dir))
    assert not re.search(
        "Broadcast|CartesianProduct|Python|InArrow|InPandas|collect_list", plan
    )


def test_cleaning_and_staging_do_not_shuffle(spark, rough_dir):
    cleaned_df = clean_flights(read_table(spark, rough_dir, RAW_FLIGHTS))
    assert "Exchange" not in explain_plan(cleaned_df) + explain_plan(
        read_staged(spark, rough_dir)
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.table)
def test_mart_shuffles_once_after_partial_aggregation(spark, rough_dir, mart):
    plan = explain_plan(mart.build(read_staged(spark, rough_dir)))
    operators = re.findall(r"\w+Aggregate|Exchange|Sort", plan)
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_route_filters_are_pushed_down(spark, rough_dir):
    plan = explain_plan(ROUTE_MART.build(read_staged(spark, rough_dir)), "formatted")
    (filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "IsNotNull(dt_referencia)" in filters
        and "Not(EqualTo(id_aerodromo_origem,0))" in filters
    )


def test_deduplication_and_top_n_reduce_rows_before_shuffle(spark, rough_dir):
    assert "partial_max" in explain_plan(latest_record_versions(spark, rough_dir))
    assert re.search(
        "WindowGroupLimit.*Partial",
        explain_plan(top_routes_per_carrier(spark, rough_dir)),
    )

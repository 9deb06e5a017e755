"""Tests for data quality checks, profiles and audits, with pass and fail cases per check type."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from aerostrata.quality.listings import find_duplicate_ids
from aerostrata.quality.precision import half_precision, precision_losses
from tests.comparison import assert_rows
from tests.records import silver, table, values


def test_find_duplicate_ids_distinguishes_exact_duplicates_from_versions(spark):
    duplicates = [{"id_basica": "copied", "nm_pais": None}] * 2
    versions = [
        {"sg_uf_origem": None, "nm_regiao_origem": "SP"},
        {"nm_regiao_origem": None},
    ]
    others = [{"id_basica": "single"}, {"id_basica": None}, {"id_basica": None}]
    result_df = find_duplicate_ids(silver(spark, *duplicates, *versions, *others))
    assert_rows(
        result_df.drop("first_date", "last_date"), [("copied", 2, 1), ("r1", 2, 2)]
    )


def test_half_precision_matches_numpy(spark):
    edge_cases = [
        0,
        2049,
        2051,
        65_504,
        65_519.9,
        65_520,
        -70_000,
        2**-24,
        2**-25,
        8,
        1024,
    ]
    numbers = np.array([*edge_cases, *np.random.default_rng(3).lognormal(0, 6, 2_000)])
    with np.errstate(over="ignore"):
        expected = [
            float(x) if np.isfinite(x) else None for x in numbers.astype(np.float16)
        ]
    df = table(spark, "x double", [(x,) for x in numbers])
    assert values(df.select(half_precision(F.col("x")))) == expected


def test_precision_losses_per_column(spark):
    weights = [1.5, 2049, 2049, 70_000.1, None]
    df = table(
        spark, "kg double, unused double, n int", [(kg, None, 1) for kg in weights]
    )
    assert values(precision_losses(df)) == [("kg", 4, 1, 2, 1, 1.0, 2.0)]

"""Impute missing passenger counts, which staging would otherwise treat as zero."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.periods import month_index
from aerostrata.operators.joins import lookup_join
from aerostrata.plans.staging import read_usable_silver
from aerostrata.schemas import ROUTE
from aerostrata.sources.scratch import materialize

# Grouping keys for the load factor effects, from coarsest to finest.
_EFFECT_LEVELS = (("month_of_year",), ("id_empresa",), ("id_empresa", *ROUTE))
# Pseudo-count of zero-effect records that shrinks each group's effect toward zero.
_PRIOR_RECORDS = 5


class LoadFactorModel:
    """Additive load factor model: a linear trend plus month, carrier and route effects.

    The training data is scanned once and aggregated to means per carrier, route and month. Each
    level is then fitted to the residuals of the coarser levels. Effects are kept as DataFrames and
    applied through joins.
    """

    def __init__(self, train_df: DataFrame):
        stats_df = materialize(
            _with_month_columns(train_df)
            .groupBy("id_empresa", *ROUTE, "month", "month_of_year")
            .agg(
                F.expr("count(*) AS n"),
                F.expr(
                    "avg(least(nr_passag_pagos / nr_assentos_ofertados, 1)) AS observed"
                ),
            )
        )
        self._trend = _fit_trend(stats_df)
        self._effects: list[tuple[list[str], DataFrame]] = []
        effect = F.expr(
            f"sum(n * (observed - load)) / (sum(n) + {_PRIOR_RECORDS}) AS effect"
        )
        for keys in _EFFECT_LEVELS:
            effects_df = self._with_load(stats_df).groupBy(*keys).agg(effect)
            self._effects.append((list(keys), materialize(effects_df)))

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add a passenger ``estimate`` to silver records, clamped between 0 and the seat count."""
        estimate_expr = (
            "nr_assentos_ofertados * greatest(0, least(load, 1)) AS estimate"
        )
        return self._with_load(_with_month_columns(df)).selectExpr(
            *df.columns, estimate_expr
        )

    def _with_load(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("load", F.expr(self._trend))
        for keys, effects_df in self._effects:
            df = lookup_join(df, effects_df, keys, "left")
            df = df.withColumn("load", F.expr("load + coalesce(effect, 0)")).drop(
                "effect"
            )
        return df


def _with_month_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "month": month_index("dt_referencia"),
            "month_of_year": F.month("dt_referencia"),
        }
    )


def _fit_trend(stats_df: DataFrame) -> str:
    """Fit a weighted least-squares line over ``month`` and return it as a SQL expression."""
    terms = ("month", "observed", "pow(month, 2)", "month * observed")
    means_df = stats_df.selectExpr(
        *(f"coalesce(sum(double(n) * {t}) / sum(n), 0)" for t in terms)
    )
    mean_x, mean_y, mean_xx, mean_xy = means_df.first()
    # Regularise with a year's worth of extra variance, so that seasonality in a short history is
    # not mistaken for a trend.
    slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2 + 12**2)
    return f"{mean_y!r}D + {slope!r}D * (month - {mean_x!r}D)"


def impute_passengers(silver_df: DataFrame, holdout_from: date) -> DataFrame:
    """Estimate passengers for records with a null count or dated ``holdout_from`` or later.

    The model is trained only on earlier records, so the holdout set can be used to measure its
    accuracy. Records without seats are excluded.
    """
    flights_df = silver_df.filter("nr_assentos_ofertados > 0")
    is_held_out = F.col("dt_referencia") >= holdout_from.isoformat()
    model = LoadFactorModel(
        flights_df.filter(~is_held_out).filter("nr_passag_pagos >= 0")
    )
    scoring_df = flights_df.filter(is_held_out | F.isnull("nr_passag_pagos"))
    return model.estimate(scoring_df).select(
        "id_basica",
        "id_empresa",
        "dt_referencia",
        "nr_assentos_ofertados",
        "nr_passag_pagos",
        "estimate",
    )


def impute_missing_passengers(
    spark: SparkSession, data_dir: str, holdout_from: date = date(2023, 1, 1)
) -> DataFrame:
    """Return passenger estimates for records with a null count and for the holdout period."""
    return impute_passengers(read_usable_silver(spark, data_dir), holdout_from)

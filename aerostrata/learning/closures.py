"""Route closure prediction: which routes a carrier will stop serving next year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.plans.staging import AIRPORT_PAIR, HAS_DISTINCT_AIRPORTS, read_staged
from aerostrata.schemas import ROUTE
from aerostrata.sources.scratch import materialize

_CARRIER_ROUTE_KEYS = ("id_empresa", *ROUTE)
_LOOKBACK_YEARS = 4

# Carrier-route features as of year end. The pair_* columns cover both directions of the route.
_FEATURES = (
    "ln(registros)",
    "ln(pair_records)",
    "log1p(pair_history / greatest(1, least(pair_age, {memory})))",
    "sqrt((pair_records + pair_history) / (1 + least(pair_age, {memory})))",
    "double(pair_age = 0)",
    "log1p(pair_age)",
    "(12 - pair_last_month) / 12",
    "log1p(pair_records * (12 - pair_last_month) / pair_last_month)",
    "least(greatest(try_divide(passengers, seats), 0), 1)",
    "double(seats <= 0)",
    "ln(carrier_records / carrier_routes)",
    "log1p(carrier_records * (12 - carrier_last_month) / carrier_last_month)",
)


def score_closure_risk(staged: DataFrame, year: int) -> DataFrame:
    """Predict the ``risk`` that each carrier-route active in ``year`` has no records the next year.

    A logistic regression is trained on all earlier years, whose labels are known by the end of
    ``year``. ``closed`` holds the observed outcome for the following year, for evaluation.
    """
    flights = staged.filter(
        f"{HAS_DISTINCT_AIRPORTS} AND year(dt_referencia) <= {year + 1}"
    )
    route_years = flights.groupBy(
        *_CARRIER_ROUTE_KEYS, F.year("dt_referencia").alias("ano")
    ).agg(
        F.expr("count(*) AS registros"),
        F.expr("max(month(dt_referencia)) AS last_month"),
        F.expr("sum(passageiros) AS passengers"),
        F.expr("sum(assentos_ofertados) AS seats"),
    )
    examples = materialize(_build_features(materialize(route_years)))
    examples = examples.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.expr("double(closed)"),
        }
    )
    training_set = examples.filter(f"ano < {year}")
    scoring_set = examples.filter(f"ano = {year}")

    total_count, closed_count = training_set.selectExpr(
        "count(*)", "count_if(closed)"
    ).first()
    if 0 < closed_count < total_count:
        model = LogisticRegression(regParam=1e-4).fit(training_set)
        scored = model.transform(scoring_set).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = scoring_set.withColumn(
            "risk", F.lit((closed_count + 1) / (total_count + 2))
        )
    return scored.select(*_CARRIER_ROUTE_KEYS, "registros", "closed", "risk")


def _build_features(route_years: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``closed`` label for each carrier, route and year."""
    carrier_stats = route_years.groupBy("id_empresa", "ano").agg(
        F.expr("sum(registros) AS carrier_records"),
        F.expr("count(*) AS carrier_routes"),
        F.expr("max(last_month) AS carrier_last_month"),
    )
    pair_keys = ("id_empresa", "airport_a", "airport_b")
    pair_window = Window.partitionBy(*pair_keys).orderBy("ano")
    route_window = Window.partitionBy(*pair_keys, "id_aerodromo_origem").orderBy("ano")
    year_window = pair_window.rangeBetween(0, 0)
    lookback_window = pair_window.rangeBetween(-_LOOKBACK_YEARS, -1)
    window_columns = {
        "pair_records": F.sum("registros").over(year_window),
        "pair_last_month": F.max("last_month").over(year_window),
        "pair_history": F.coalesce(F.sum("registros").over(lookback_window), F.lit(0)),
        "pair_age": F.col("ano") - F.min("ano").over(pair_window),
        "next_served": F.lead("ano").over(route_window),
    }
    features_sql = ", ".join(_FEATURES).format(memory=_LOOKBACK_YEARS)
    return (
        route_years.join(carrier_stats, ["id_empresa", "ano"])
        .selectExpr("*", *AIRPORT_PAIR)
        .withColumns(window_columns)
        .selectExpr(
            *_CARRIER_ROUTE_KEYS,
            "ano",
            "registros",
            "next_served IS DISTINCT FROM ano + 1 AS closed",
            f"array({features_sql}) AS features",
        )
    )


def predict_route_closure(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Predict the closure probability of each carrier-route active in ``year``."""
    return score_closure_risk(read_staged(spark, data_dir), year)

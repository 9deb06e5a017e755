"""Per-carrier linear regression of flight time on distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.plans.staging import read_staged


def fit_flight_times(staged: DataFrame, min_records: int = 10) -> DataFrame:
    """Fit an OLS regression of hours on distance per carrier, using rows where both are positive.

    The fit only needs statistics that support partial aggregation, so it scales to large carriers.
    """
    flights = staged.filter("horas_voadas > 0 AND distancia_km > 0")
    moments = flights.groupBy("id_empresa").agg(
        F.expr("count(*) AS n_records"),
        F.expr("avg(distancia_km) AS mean_km"),
        F.expr("avg(horas_voadas) AS mean_hours"),
        F.expr("var_pop(distancia_km) AS km_variance"),
        F.expr("var_pop(horas_voadas) AS hours_variance"),
        F.expr("covar_pop(distancia_km, horas_voadas) AS covariance"),
        # Merging partial aggregates can give a constant column a tiny variance, so use min and max.
        F.expr("min(distancia_km) < max(distancia_km) AS km_vary"),
        F.expr("min(horas_voadas) < max(horas_voadas) AS hours_vary"),
    )
    eligible_carriers = moments.filter(f"n_records >= {min_records} AND km_vary")
    slope = F.expr("IF(hours_vary, try_divide(covariance, km_variance), 0)")
    return eligible_carriers.withColumn("hours_per_km", slope).selectExpr(
        "id_empresa",
        "n_records",
        "mean_hours - hours_per_km * mean_km AS intercept_hours",
        "hours_per_km",
        "IF(hours_vary, try_divide(hours_per_km * covariance, hours_variance), NULL) AS r_squared",
    )


def flight_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's fixed time per flight (intercept) and time per kilometre (slope)."""
    return fit_flight_times(read_staged(spark, data_dir))

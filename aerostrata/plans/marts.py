"""The carrier and route gold marts.

A mart is computed in two steps: aggregate exact totals per group, then derive the published
measures. Totals can be added and subtracted without rounding error, so batch, incremental and
streaming builds all share these definitions and produce identical rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import exact_sum, load_factor, rounded_ratio
from aerostrata.functions.periods import season_label
from aerostrata.plans.staging import HAS_ROUTE
from aerostrata.schemas import CARRIER_COLUMNS, DESTINATION_COLUMNS, ORIGIN_COLUMNS

_COUNTS = ("registros", "total_voos", "total_passageiros")


def traffic_counts() -> list[Column]:
    """Return aggregate expressions for the record, take-off and passenger counts of staged rows."""
    return [
        F.expr("count(*) AS registros"),
        F.expr("sum(quantidade_voos) AS total_voos"),
        F.expr("sum(passageiros) AS total_passageiros"),
    ]


@dataclass(frozen=True)
class Mart:
    """An aggregate of the staged records that satisfy ``condition``.

    Each staged column in ``summed`` is summed into ``sum_<column>``. ``measures`` returns the output
    columns that follow the keys, computed from those totals and from :func:`traffic_counts`.
    """

    table: str
    keys: tuple[str, ...]
    summed: tuple[str, ...]
    measures: Callable[[], list[Column | str]]
    condition: str = "true"

    def totals(self, staged: DataFrame) -> DataFrame:
        """Aggregate a batch or stream of staged records into totals per group."""
        sums = [exact_sum(name).alias(f"sum_{name}") for name in self.summed]
        return (
            staged.filter(self.condition)
            .groupBy(*self.keys)
            .agg(*traffic_counts(), *sums)
        )

    def publish(self, totals: DataFrame, keep_totals: bool = False) -> DataFrame:
        """Derive the mart's rows from totals, keeping the ``sum_*`` columns if ``keep_totals``."""
        sums = [f"sum_{name}" for name in self.summed] if keep_totals else []
        return totals.select(*self.keys, *self.measures(), *sums)

    def build(self, staged: DataFrame) -> DataFrame:
        """Compute the mart's rows from staged records."""
        return self.publish(self.totals(staged))


def _carrier_measures() -> list[Column | str]:
    return [
        F.expr(season_label("trimestre")).alias("periodo_sazonal"),
        *_COUNTS,
        F.expr("double(sum_carga_kg) AS total_carga_kg"),
        F.expr("double(sum_horas_voadas) AS total_horas_voadas"),
        rounded_ratio("sum_distancia_km", "registros").alias("media_distancia_km"),
        F.expr("double(sum_assentos_ofertados) AS total_assentos_ofertados"),
        load_factor("total_passageiros", "sum_assentos_ofertados").alias(
            "taxa_ocupacao_pct"
        ),
    ]


def _route_measures() -> list[Column | str]:
    return [
        *_COUNTS,
        rounded_ratio("sum_distancia_km", "registros").alias("distancia_media_km"),
        F.expr("double(sum_carga_kg) AS total_carga_kg"),
    ]


CARRIER_MART = Mart(
    table="mart_voos_por_empresa",
    keys=(*CARRIER_COLUMNS, "ano", "trimestre"),
    summed=("carga_kg", "horas_voadas", "distancia_km", "assentos_ofertados"),
    measures=_carrier_measures,
)
ROUTE_MART = Mart(
    table="mart_voos_por_rota",
    keys=(*ORIGIN_COLUMNS, *DESTINATION_COLUMNS, "ano"),
    summed=("carga_kg", "distancia_km"),
    measures=_route_measures,
    condition=HAS_ROUTE,
)
MARTS = (CARRIER_MART, ROUTE_MART)

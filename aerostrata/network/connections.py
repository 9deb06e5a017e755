"""Airport pairs with a one-stop connection but no nonstop flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.joins import lookup_join
from aerostrata.plans.staging import HAS_DISTINCT_AIRPORTS, read_usable_silver
from aerostrata.sources.scratch import materialize

# The days of a year are stored as a bitmask split across six longs.
_BLOCKS, _BLOCK_DAYS = 6, 61
_PAIR_KEYS = ("ano", "origin", "destination")


def find_one_stop_pairs(silver: DataFrame) -> DataFrame:
    """Summarize, per year, the directed airport pairs that have connections but no nonstop flight.

    A connection is two legs on the same carrier, the second on the same or the next day, and is
    assigned to the first leg's year. Returns counts of ``connections`` and of distinct ``days`` and
    ``carriers``, plus ``via_id``, the most frequent connecting airport (ties go to the lowest id).

    The operating days of each carrier's routes are packed into bitmasks first. The self-join then
    matches two routes once per two-month block instead of once per day, and its cost is bounded by
    the number of registered airports.
    """
    schedules = materialize(_build_route_schedules(silver))
    operated = schedules.filter("same_day != 0")
    first_legs = operated.drop("next_day").withColumnsRenamed(
        {"destination": "via", "same_day": "days"}
    )
    second_legs = schedules.withColumnRenamed("origin", "via")
    connections = lookup_join(
        first_legs, second_legs, ["id_empresa", "ano", "block", "via"]
    ).filter("origin != destination AND days & (same_day | next_day) != 0")
    mask_cols = [f"days_{block}" for block in range(_BLOCKS)]
    via_stats = connections.groupBy(*_PAIR_KEYS, "via").agg(
        F.expr(
            "sum(bit_count(days & same_day) + bit_count(days & next_day)) AS connections"
        ),
        F.expr("collect_set(id_empresa) AS carriers"),
        *(
            F.expr(
                f"bit_or(IF(block = {block}, days & (same_day | next_day), 0)) AS {name}"
            )
            for block, name in enumerate(mask_cols)
        ),
    )
    pairs = via_stats.groupBy(*_PAIR_KEYS).agg(
        F.expr("sum(connections) AS connections"),
        sum(F.bit_count(F.bit_or(name)) for name in mask_cols)
        .cast("long")
        .alias("days"),
        F.expr(
            "bigint(size(array_distinct(flatten(collect_set(carriers))))) AS carriers"
        ),
        F.expr("min(struct(-connections, via)).via AS via_id"),
    )
    renames = {"origin": "id_aerodromo_origem", "destination": "id_aerodromo_destino"}
    nonstop = operated.select(*_PAIR_KEYS).distinct()
    return pairs.join(nonstop, list(_PAIR_KEYS), "left_anti").withColumnsRenamed(
        renames
    )


def _build_route_schedules(silver: DataFrame) -> DataFrame:
    """Build bitmasks per carrier and route marking days with a same-day or next-day flight."""
    legs = silver.filter(HAS_DISTINCT_AIRPORTS).selectExpr(
        "id_empresa",
        "bigint(id_aerodromo_origem) AS origin",
        "bigint(id_aerodromo_destino) AS destination",
        "stack(2, dt_referencia, false, date_sub(dt_referencia, 1), true) AS (day, is_eve)",
    )
    block = F.expr(f"(dayofyear(day) - 1) div {_BLOCK_DAYS} AS block")
    day_bit = f"shiftleft(1L, (dayofyear(day) - 1) % {_BLOCK_DAYS})"
    year = F.year("day").alias("ano")
    return legs.groupBy("id_empresa", "origin", "destination", year, block).agg(
        F.expr(f"bit_or(IF(is_eve, 0, {day_bit})) AS same_day"),
        F.expr(f"bit_or(IF(is_eve, {day_bit}, 0)) AS next_day"),
    )


def one_stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per year, the airport pairs with a one-stop connection but no nonstop flight."""
    return find_one_stop_pairs(read_usable_silver(spark, data_dir))

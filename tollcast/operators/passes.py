"""Pass-event operators: validation, quarantine, window counts and de-duplication.

Counting is a plain ``groupBy``: Spark aggregates partially inside each task
before the shuffle, so a plaza holding a third of all passes sends one partial
count per task and window, never its raw rows, across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.functions.time import add_minutes, seconds_between, window_start

SERIES = ("tollgate_id", "direction")


def is_valid_pass(pass_time="pass_time", tollgate_id="tollgate_id", direction="direction") -> Column:
    """A pass counts when its time is known, its plaza id is at least 1 and its direction is 0 or 1.

    Written as plain comparisons so that a filter on it reaches the parquet
    scan; a null plaza or direction makes it null, which a filter drops.
    """
    return F.col(pass_time).isNotNull() & (F.col(tollgate_id) >= 1) & F.col(direction).isin(0, 1)


def valid_passes(passes: DataFrame) -> DataFrame:
    return passes.filter(is_valid_pass())


# Quarantine rules for stored pass rows, in report order.
PASS_RULES = ("null_pass_time", "bad_tollgate", "bad_direction", "clock_ahead")


def pass_rules() -> dict[str, Column]:
    return {
        "null_pass_time": F.col("pass_time").isNull(),
        "bad_tollgate": F.col("tollgate_id").isNull() | (F.col("tollgate_id") < 1),
        "bad_direction": F.col("direction").isNull() | ~F.col("direction").isin(0, 1),
        "clock_ahead": F.coalesce(F.col("pass_time") > F.col("received_at"), F.lit(False)),
    }


def pass_rule_flags(passes: DataFrame) -> DataFrame:
    """One array column ``reasons`` listing every rule a row breaks."""
    reasons = F.filter(
        F.array(*[F.when(rule, F.lit(name)) for name, rule in pass_rules().items()]),
        lambda r: r.isNotNull(),
    )
    return passes.withColumn("reasons", reasons)


def quarantined_passes(passes: DataFrame) -> DataFrame:
    """Rows that may not be counted, with the rules they break."""
    return pass_rule_flags(passes).filter(~F.coalesce(is_valid_pass(), F.lit(False)))


def window_counts(
    df: DataFrame,
    time_col: str = "pass_time",
    keys: Sequence[str] = SERIES,
    minutes: int = 20,
) -> DataFrame:
    """Count rows per key and half-open tumbling window; empty windows are absent."""
    start = window_start(time_col, minutes).alias("window_start")
    return (
        df.groupBy(*keys, start)
        .agg(F.count(F.lit(1)).alias("volume"))
        .select(
            *[F.col(k) for k in keys],
            "window_start",
            add_minutes("window_start", minutes).alias("window_end"),
            "volume",
        )
    )


def first_deliveries(passes: DataFrame) -> DataFrame:
    """One row per pass_id: the earliest delivery.

    Ties on received_at go to the smaller pass_time, then tollgate_id, then
    direction.  Written as a ``min`` of a struct so that repeated loads of one
    id collapse in the partial aggregate before the shuffle.
    """
    first = F.min(F.struct("received_at", "pass_time", "tollgate_id", "direction")).alias("f")
    return passes.groupBy("pass_id").agg(first).select(
        "pass_id",
        "f.received_at",
        "f.pass_time",
        "f.tollgate_id",
        "f.direction",
    )


def delivery_delay(passes: DataFrame) -> DataFrame:
    """Add ``delay`` = received_at minus pass_time in whole seconds."""
    return passes.withColumn("delay", seconds_between("pass_time", "received_at"))

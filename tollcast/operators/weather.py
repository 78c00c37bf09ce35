"""Weather operators: sentinel repair, run detection, date rank, conflicts and merges.

Weather is one region-wide series ordered by date, hour and issue time.  Every
operator that needs a neighbour in that order works per day with windows and
carries values across days through a one-row-per-day summary
(:mod:`tollcast.operators.ordering`), so no step puts the whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.operators.ordering import global_row_number, nearest_marked
from tollcast.sources.tables import MEASURES

# The value the weather feed writes for an unusable wind-direction reading.
SENTINEL = 999017.0

# Measures other than wind direction, used only to order exact ties reproducibly.
_TIE_BREAK = tuple(m for m in MEASURES if m != "wind_direction")


def weather_order(value: str = "wind_direction") -> list[Column]:
    """Series order after the date bucket: hour, issue time, then the value (nulls first)."""
    return [
        F.col("obs_hour").asc(),
        F.col("issued_at").asc(),
        F.col(value).asc_nulls_first(),
        *[F.col(m).asc_nulls_first() for m in _TIE_BREAK],
    ]


def repair_nearest(weather: DataFrame, value: str = "wind_direction", sentinel: float = SENTINEL) -> DataFrame:
    """Replace each sentinel with the mean of the nearest valid values before and after it.

    A valid value is neither null nor the sentinel.  With a valid value on one
    side only, that value is used; with none, the result is null.  The mean is
    arithmetic, so 350 and 10 give 180.
    """
    v = F.col(value)
    valid = v.isNotNull() & (v != sentinel)
    marked = nearest_marked(weather, "obs_date", weather_order(value), valid, v, "_prev_valid", "_next_valid")
    b, a = F.col("_prev_valid"), F.col("_next_valid")
    fixed = (
        F.when(b.isNotNull() & a.isNotNull(), (b + a) / 2)
        .when(b.isNotNull(), b)
        .otherwise(a)
    )
    return marked.withColumn(value, F.when(v == sentinel, fixed).otherwise(v)).drop("_prev_valid", "_next_valid")


def repair_both(weather: DataFrame, value: str = "wind_direction", sentinel: float = SENTINEL) -> DataFrame:
    """Number the series and add both repairs of ``value``.

    Adds ``pos`` (1-based place in the series order), ``total`` (rows),
    ``repaired_nearest`` (as :func:`repair_nearest`), ``repaired_sequential`` and
    ``run_anchor`` (for a sentinel: the position of the last non-sentinel row
    before it, 0 when none).

    The sequential repair is the in-place loop ``x[i] = (x[i-1] + raw[i+1]) / 2``
    run top to bottom over sentinels, with null when a neighbour is missing or
    null.  Inside a run of k sentinels after value a and before raw value b,
    the j-th becomes ``S + (a - S) / 2**j`` for j < k and
    ``(S + (a - S) / 2**(k-1) + b) / 2`` for the last, so no recursion is needed.
    """
    v = F.col(value)
    is_sent = F.coalesce(v == sentinel, F.lit(False))
    numbered = global_row_number(weather, "obs_date", weather_order(value), "pos", total="total")
    valid = v.isNotNull() & ~is_sent
    near = nearest_marked(numbered, "obs_date", weather_order(value), valid, v, "_prev_valid", "_next_valid")
    anchor = F.struct(F.col("pos").alias("p"), v.alias("x"))
    both = nearest_marked(near, "obs_date", weather_order(value), ~is_sent, anchor, "_before", "_after")
    b, a = F.col("_prev_valid"), F.col("_next_valid")
    nearest = F.when(b.isNotNull() & a.isNotNull(), (b + a) / 2).when(b.isNotNull(), b).otherwise(a)
    pos_a = F.coalesce(F.col("_before.p"), F.lit(0))
    pos_b = F.coalesce(F.col("_after.p"), F.col("total") + 1)
    first_val = F.col("_before.x")
    next_val = F.col("_after.x")
    j = F.col("pos") - pos_a
    k = pos_b - pos_a - 1
    s = F.lit(sentinel)
    inside = s + (first_val - s) / F.pow(F.lit(2.0), j)
    last = (s + (first_val - s) / F.pow(F.lit(2.0), k - 1) + next_val) / 2
    sequential = F.when(j < k, inside).otherwise(last)
    return (
        both.withColumn("repaired_nearest", F.when(is_sent, nearest).otherwise(v))
        .withColumn("repaired_sequential", F.when(is_sent, sequential).otherwise(v))
        .withColumn("run_anchor", F.when(is_sent, pos_a))
        .drop("_prev_valid", "_next_valid", "_before", "_after")
    )


def repair_sequential(weather: DataFrame, value: str = "wind_direction", sentinel: float = SENTINEL) -> DataFrame:
    """Weather with ``value`` repaired as the in-place sequential loop does."""
    cols = weather.columns
    return repair_both(weather, value, sentinel).select(
        *[F.col("repaired_sequential").alias(c) if c == value else F.col(c) for c in cols]
    )


def sentinel_runs(weather: DataFrame, value: str = "wind_direction", sentinel: float = SENTINEL) -> DataFrame:
    """One row per maximal run of consecutive sentinels in the series order."""
    r = repair_both(weather, value, sentinel).filter(F.col("run_anchor").isNotNull())
    start = F.min_by(F.struct("obs_date", "obs_hour", "issued_at"), "pos")
    runs = r.groupBy("run_anchor").agg(
        start.alias("s"),
        F.count(F.lit(1)).cast("int").alias("run_length"),
        F.max("pos").alias("_last"),
        F.max("total").alias("_total"),
    )
    return runs.select(
        F.col("s.obs_date").alias("start_date"),
        F.col("s.obs_hour").alias("start_hour"),
        F.col("s.issued_at").alias("start_issued_at"),
        "run_length",
        ((F.col("run_anchor") == 0) | (F.col("_last") == F.col("_total"))).alias("at_edge"),
    )


def date_rank(weather: DataFrame, date_col: str = "obs_date", name: str = "date_rank") -> DataFrame:
    """Average rank of the date: with c rows on earlier dates and k on this one, c + (k + 1) / 2.

    Counts are taken per date and accumulated over the small per-date table,
    then joined back to the rows.
    """
    counts = weather.groupBy(date_col).count()
    before = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        date_col,
        (F.coalesce(F.sum("count").over(before), F.lit(0)) + (F.col("count") + 1) / 2).cast("double").alias(name),
    )
    return weather.join(ranks, date_col)


def slot_conflicts(weather: DataFrame) -> DataFrame:
    """Reading slots delivered more than once: rows, distinct rows, distinct values, issue range.

    Stacked aggregations (whole row, then measures, then slot) count the
    distinct tuples with nulls equal to nulls.
    """
    slot = ["obs_date", "obs_hour"]
    per_row = weather.groupBy(*slot, "issued_at", *MEASURES).agg(F.count(F.lit(1)).alias("copies"))
    per_value = per_row.groupBy(*slot, *MEASURES).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("issued_at").alias("first_issued_at"),
        F.max("issued_at").alias("last_issued_at"),
    )
    per_slot = per_value.groupBy(*slot).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("first_issued_at").alias("first_issued_at"),
        F.max("last_issued_at").alias("last_issued_at"),
    )
    return per_slot.filter(F.col("rows") > 1)


def merge_latest(readings: DataFrame) -> DataFrame:
    """Reduce readings (and earlier merge results) to one current reading per slot.

    The latest ``issued_at`` wins.  Rows sharing that time must agree on all
    seven measures; otherwise the slot is marked ``conflict`` with null
    measures.  The reduction is associative and commutative, so merging
    deliveries one by one, in any order or split, gives the same table, and
    re-delivered rows change nothing.
    """
    slot = ["obs_date", "obs_hour"]
    if "conflict" not in readings.columns:
        readings = readings.withColumn("conflict", F.lit(False))
    latest = readings.groupBy(*slot).agg(F.max("issued_at").alias("issued_at"))
    top = readings.join(latest, [*slot, "issued_at"])
    distinct = top.groupBy(*slot, "issued_at", *MEASURES).agg(F.max(F.col("conflict").cast("int")).alias("_c"))
    reduced = distinct.groupBy(*slot, "issued_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_c").alias("_c"),
        F.first(F.struct(*MEASURES)).alias("_m"),
    )
    conflict = (F.col("_n") > 1) | (F.col("_c") == 1)
    return reduced.select(
        *slot,
        "issued_at",
        *[F.when(~conflict, F.col(f"_m.{m}")).alias(m) for m in MEASURES],
        conflict.alias("conflict"),
    )

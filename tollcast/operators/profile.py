"""Distribution profiles: box-plot statistics, outliers and approximate quantiles.

Quartiles interpolate linearly at 0-based position (n - 1) * p, and a whisker is
the most extreme observed value within ``whisker`` times the inter-quartile range
of the box.  Exact percentiles keep each group's values in memory; use
``approx_quantiles`` when a group is too large for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null plaza is its own group)."""
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    return left.join(renamed, cond).drop(*[f"_rk_{k}" for k in keys])


def box_stats(df: DataFrame, value: str, keys: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """n, q1, median, q3, whiskers and outlier count of ``value`` per key; nulls ignored."""
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    quart = values.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.percentile("_v", [0.25, 0.5, 0.75]).alias("_q"),
    )
    quart = quart.select(
        *keys,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumn("_lo", F.col("q1") - whisker * iqr).withColumn("_hi", F.col("q3") + whisker * iqr)
    # The fence table has one row per group; it is joined back to the values.
    ends = (
        _join_keys(values, fences.select(*keys, "_lo", "_hi"), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
            F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
            F.count(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")), 1)).alias("outliers"),
        )
    )
    return _join_keys(quart, ends, keys).select(
        *keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def box_outliers(df: DataFrame, value: str, keys: Sequence[str], stats: DataFrame) -> DataFrame:
    """Rows of ``df`` whose value lies beyond its group's whiskers, with ``side``."""
    s = stats.select(*keys, "lower_whisker", "upper_whisker")
    joined = _join_keys(df, s, keys)
    v = F.col(value)
    side = F.when(v < F.col("lower_whisker"), "low").when(v > F.col("upper_whisker"), "high")
    return joined.withColumn("side", side).filter(F.col("side").isNotNull()).drop("lower_whisker", "upper_whisker")


def approx_quantiles(
    df: DataFrame, value: str, keys: Sequence[str], probs: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per key: observed values within 1/accuracy of the rank."""
    ps = list(probs.values())
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, ps, accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])

"""Global row order without a single-partition window.

A window with no ``partitionBy`` sends every row to one task.  These helpers get
the same numbers with a two-level scheme: rows are numbered inside buckets (for
example one calendar day, which never straddles the sort order), and a small
table with one row per bucket supplies each bucket's offset.  Only that bucket
table, whose size is the number of buckets, is ordered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_offsets(counts: DataFrame, bucket: str, count_col: str) -> DataFrame:
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        bucket,
        F.coalesce(F.sum(count_col).over(before), F.lit(0)).alias("_offset"),
        F.sum(count_col).over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )


def global_row_number(
    df: DataFrame, bucket: str, order: Sequence[Column | str], name: str = "pos", total: str | None = None
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the order (bucket, *order).

    ``bucket`` must be the leading part of the order.  Ties in ``order`` are
    numbered arbitrarily.  ``total`` optionally adds the row count.
    """
    offsets = _bucket_offsets(df.groupBy(bucket).count(), bucket, "count")
    inner = Window.partitionBy(bucket).orderBy(*order)
    out = df.join(offsets, bucket).withColumn(name, F.col("_offset") + F.row_number().over(inner))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_offset", "_total")


def global_dense_rank(df: DataFrame, bucket: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = dense rank of ``value`` over all rows; ``bucket`` is a function of ``value``."""
    distinct = df.select(bucket, value).distinct()
    counts = distinct.groupBy(bucket).count()
    offsets = _bucket_offsets(counts, bucket, "count")
    ranked = distinct.join(offsets, bucket).select(
        value,
        (F.col("_offset") + F.row_number().over(Window.partitionBy(bucket).orderBy(value))).cast("int").alias(name),
    )
    return df.join(ranked, value)


def nearest_marked(
    df: DataFrame,
    bucket: str,
    order: Sequence[Column | str],
    mark: Column,
    payload: Column,
    before: str = "before",
    after: str = "after",
) -> DataFrame:
    """For each row, the payload of the nearest marked row before and after it.

    The search runs over the whole order (bucket, *order), crossing buckets: the
    in-bucket answer comes from a bucket-partitioned window, and a one-row-per-
    bucket summary carries the last (first) marked payload of earlier (later)
    buckets into buckets that have none of their own.
    """
    marked = F.when(mark, payload)
    ordered = Window.partitionBy(bucket).orderBy(*order)
    w_before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    w_after = ordered.rowsBetween(1, Window.unboundedFollowing)
    w_all = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = (
        df.withColumn("_mark_payload", marked)
        .withColumn("_b", F.last("_mark_payload", ignorenulls=True).over(w_before))
        .withColumn("_a", F.first("_mark_payload", ignorenulls=True).over(w_after))
        .withColumn("_bl", F.last("_mark_payload", ignorenulls=True).over(w_all))
        .withColumn("_bf", F.first("_mark_payload", ignorenulls=True).over(w_all))
    )
    summary = local.groupBy(bucket).agg(
        F.first("_bl", ignorenulls=True).alias("_last"),
        F.first("_bf", ignorenulls=True).alias("_first"),
    )
    prev_buckets = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    next_buckets = Window.orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        bucket,
        F.last("_last", ignorenulls=True).over(prev_buckets).alias("_carry_b"),
        F.first("_first", ignorenulls=True).over(next_buckets).alias("_carry_a"),
    )
    return (
        local.join(carry, bucket)
        .withColumn(before, F.coalesce("_b", "_carry_b"))
        .withColumn(after, F.coalesce("_a", "_carry_a"))
        .drop("_mark_payload", "_b", "_a", "_bl", "_bf", "_carry_b", "_carry_a")
    )

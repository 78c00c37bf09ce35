"""Keeping the volume table current by merging daily batches of arriving pass records.

A batch is every record received on one date.  Its counts per window are kept in
a delta partition named by that date, and the volume table is the sum of all
deltas, partitioned by window date.  Merging counts all new batches in one pass
over the records, replaces their deltas and rebuilds only the window dates that
they touch.  A batch is recorded as applied, with a digest of its records, after
that: so applying it again changes nothing, a merge that stopped halfway is
redone, and a date that receives more records later is counted anew.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.functions.time import add_minutes, window_start
from tollcast.operators.passes import SERIES, is_valid_pass
from tollcast.session import read_if_written

KEY = (*SERIES, "window_start")


APPLIED_SCHEMA = "batch_date date, records bigint, digest bigint, applied_at timestamp_ntz"


def applied_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each applied batch with the number and the digest of its records when it was last applied."""
    applied = read_if_written(spark, f"{root}/applied", APPLIED_SCHEMA)
    last = applied.groupBy("batch_date").agg(F.max_by(F.struct("records", "digest"), "applied_at").alias("last"))
    return last.select("batch_date", "last.*")


def _window_dates(spark: SparkSession, root: str, dates: list) -> set:
    deltas = read_if_written(spark, f"{root}/deltas", "window_date date, batch_date date")
    return {r.window_date for r in deltas.where(F.col("batch_date").isin(dates)).select("window_date").distinct().collect()}


def apply_batches(spark: SparkSession, root: str, passes: DataFrame, batches: DataFrame) -> None:
    """Merge the batches of ``passes`` named in ``batches`` (one row per date) into the volume table."""
    found = batches.collect()
    dates = [r.batch_date for r in found]
    if not dates:
        return
    arrived = F.to_date("received_at").alias("batch_date")
    first, after = min(dates), max(dates) + datetime.timedelta(days=1)
    new = passes.where((F.col("received_at") >= F.lit(first)) & (F.col("received_at") < F.lit(after)) & arrived.isin(dates))
    touched = _window_dates(spark, root, dates)
    counts = new.where(is_valid_pass()).groupBy(*SERIES, window_start("pass_time").alias("window_start"), arrived).agg(
        F.count("*").alias("volume")
    )
    _replace(counts.withColumn("window_date", F.to_date("window_start")), "batch_date", f"{root}/deltas")
    touched |= _window_dates(spark, root, dates)
    if touched:
        _rebuild(spark, root, sorted(touched))
    now = datetime.datetime.now()
    done = spark.createDataFrame([(*r, now) for r in found], APPLIED_SCHEMA)
    done.coalesce(1).write.mode("append").parquet(f"{root}/applied")


def _replace(rows: DataFrame, partition: str, path: str) -> None:
    """Write ``rows`` over the partitions that they belong to; others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def _rebuild(spark: SparkSession, root: str, touched: list) -> None:
    """Replace the volumes of the given window dates by the sums of all deltas."""
    deltas = spark.read.parquet(f"{root}/deltas").filter(F.col("window_date").isin(touched))
    rebuilt = deltas.groupBy(*KEY, "window_date").agg(
        F.sum("volume").cast("bigint").alias("volume"), F.max("batch_date").alias("last_batch")
    )
    _replace(rebuilt, "window_date", f"{root}/volumes")


def merge_daily_batches(spark: SparkSession, passes: DataFrame, root: str) -> DataFrame:
    """Apply every daily batch of ``passes`` that is new or has other records than when it was applied; return the table.

    ``passes`` holds all records so far, not only the new ones.
    """
    row = F.xxhash64("pass_time", *SERIES, "received_at")
    batches = passes.groupBy(F.to_date("received_at").alias("batch_date")).agg(
        F.count("*").alias("records"), F.sum(F.pmod(row, F.lit(2**31 - 1))).alias("digest")
    )
    apply_batches(spark, root, passes, batches.subtract(applied_batches(spark, root)).orderBy("batch_date"))
    return volume_table(spark, root)


def volume_table(spark: SparkSession, root: str) -> DataFrame:
    v = read_if_written(spark, f"{root}/volumes", "tollgate_id int, direction int, window_start timestamp_ntz, volume bigint, last_batch date")
    return v.select(*KEY, add_minutes("window_start", 20).alias("window_end"), "volume", "last_batch")

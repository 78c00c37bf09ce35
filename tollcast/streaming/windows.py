"""Streaming window counts of arriving pass records.

A pass record counts when it is valid and arrives no later than the allowed
lateness ``L`` after it happened (``received_at - pass_time <= L``; clocks that
run ahead give negative delays, which count).  Records arrive in
``received_at`` order, so once the latest arrival is past ``window_end + L`` no
countable record for that window can still come: the window is final and is
emitted exactly once.  Where files arrive out of order, a record can still belong
to an emitted window; that window then gets a revised volume, which replaces the
emitted one in the volume table.

Each micro-batch is handled by ``foreachBatch`` with plain DataFrame jobs:
the batch is counted per window, merged with the open-window counts left by
the previous batch, and split into final windows (appended to the volume
table) and still-open ones.  Everything a batch writes goes to folders named by
its batch id and is overwritten on replay, and the stream's own checkpoint
records which batches finished, so a restart after a stop neither loses nor
repeats a record.  When a bounded run ends, :func:`flush` emits the windows
that are still open.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from tollcast.functions.time import add_minutes, seconds_between_up, window_start
from tollcast.operators.passes import SERIES, is_valid_pass
from tollcast.session import read_if_written

# Columns of arriving pass records the stream reads, with their types.
PASS_STREAM_SCHEMA = StructType(
    [
        StructField("pass_id", LongType()),
        StructField("pass_time", TimestampNTZType()),
        StructField("tollgate_id", IntegerType()),
        StructField("direction", IntegerType()),
        StructField("vehicle_model", IntegerType()),
        StructField("has_etc", IntegerType()),
        StructField("vehicle_type", IntegerType()),
        StructField("received_at", TimestampNTZType()),
    ]
)
KEY = (*SERIES, "window_start")
#: Arriving files counted together; more wait for the next batch.
FILES_PER_BATCH = 1000
COUNT_SCHEMA = "tollgate_id int, direction int, window_start timestamp_ntz, volume bigint"


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming count: sink tables, open-window state and the stream checkpoint."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def final(self, batch) -> str:
        return f"{self.root}/final/batch={batch}"

    def revised(self, batch) -> str:
        return f"{self.root}/revised/batch={batch}"

    def open_windows(self, batch) -> str:
        return f"{self.root}/open/batch={batch}"

    def progress(self, batch) -> str:
        return f"{self.root}/progress/batch={batch}"

    @property
    def at_end(self) -> str:
        return f"{self.root}/at_end"

    def late(self, batch) -> str:
        return f"{self.root}/late/batch={batch}"

    def seen(self, batch) -> str:
        return f"{self.root}/seen/batch={batch}"


def read_pass_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass records arriving as parquet files in the folder ``path``, with an explicit schema; oldest files first."""
    reader = spark.readStream.schema(PASS_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def with_delay(df: DataFrame) -> DataFrame:
    return df.withColumn("_delay", seconds_between_up("pass_time", "received_at"))


class WindowCounter:
    """``foreachBatch`` handler counting (optionally first-delivery) passes per window."""

    def __init__(self, paths: StreamPaths, lateness_seconds: int, distinct: bool = False):
        self.paths = paths
        self.lateness = lateness_seconds
        self.distinct = distinct

    def _previous(self, spark: SparkSession, batch_id: int):
        if batch_id == 0:
            return (
                spark.createDataFrame([], COUNT_SCHEMA),
                None,
                spark.createDataFrame([], "pass_id bigint, expires_at timestamp_ntz"),
            )
        prev = batch_id - 1
        open_counts = spark.read.schema(COUNT_SCHEMA).parquet(self.paths.open_windows(prev))
        progress = spark.read.schema("max_received timestamp_ntz").parquet(self.paths.progress(prev)).first()
        seen = spark.createDataFrame([], "pass_id bigint, expires_at timestamp_ntz")
        if self.distinct:
            seen = spark.read.schema(seen.schema).parquet(self.paths.seen(prev))
        return open_counts, (progress.max_received if progress else None), seen

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        open_counts, max_received, seen = self._previous(spark, batch_id)
        rows = with_delay(batch)
        # One pass over the batch gives its counts, its late records and its last arrival.
        arrived = (
            rows.groupBy(
                *SERIES,
                window_start("pass_time").alias("window_start"),
                is_valid_pass().alias("_valid"),
                (F.col("_delay") > self.lateness).alias("_late"),
            )
            .agg(F.count(F.lit(1)).alias("volume"), F.max("received_at").alias("_last"))
            .persist()
        )
        late = arrived.where("_valid and _late").groupBy("tollgate_id").agg(F.sum("volume").alias("late_rows"))
        late.write.mode("overwrite").parquet(self.paths.late(batch_id))

        if self.distinct:
            first = rows.where(is_valid_pass() & (F.col("_delay") <= self.lateness)).groupBy("pass_id").agg(
                F.min(F.struct("received_at", "pass_time", "tollgate_id", "direction")).alias("f")
            ).select("pass_id", "f.*")
            counted = first.join(seen.select("pass_id"), "pass_id", "left_anti")
            batch_counts = counted.groupBy(*SERIES, window_start("pass_time").alias("window_start")).agg(
                F.count(F.lit(1)).alias("volume")
            )
        else:
            batch_counts = arrived.where("_valid and not _late").select(*KEY, "volume")

        merged = (
            open_counts.unionByName(batch_counts)
            .groupBy(*KEY)
            .agg(F.sum("volume").cast("bigint").alias("volume"))
        )
        batch_max = arrived.agg(F.max("_last")).first()[0]
        latest = max([t for t in (max_received, batch_max) if t is not None], default=None)
        merged = merged.withColumns({"_final": self._closed_by(latest), "_before": self._closed_by(max_received)}).cache()
        revised = self._revised(spark, merged.where("_before").select(*KEY, "volume"), batch_id)
        revised.write.mode("overwrite").parquet(self.paths.revised(batch_id))
        again = spark.read.schema(COUNT_SCHEMA).parquet(self.paths.revised(batch_id)).select(*KEY)
        # The windows a batch closes are few; one file per batch keeps them together for readers.
        final = merged.where("_final").select(*KEY, "volume").join(again, list(KEY), "left_anti")
        final.coalesce(1).write.mode("overwrite").parquet(self.paths.final(batch_id))
        merged.where("not _final").select(*KEY, "volume").write.mode("overwrite").parquet(self.paths.open_windows(batch_id))
        merged.unpersist()
        arrived.unpersist()

        if self.distinct:
            expiry = F.col("pass_time") + F.make_dt_interval(secs=F.lit(self.lateness))
            new_seen = counted.select("pass_id", expiry.alias("expires_at"))
            keep = seen.unionByName(new_seen)
            if latest is not None:
                keep = keep.filter(F.col("expires_at") >= F.lit(latest))
            keep.write.mode("overwrite").parquet(self.paths.seen(batch_id))
        # Last of all, since a batch counts as handled once its progress is there.
        spark.createDataFrame([(latest,)], "max_received timestamp_ntz").write.mode("overwrite").parquet(
            self.paths.progress(batch_id)
        )

    def _closed_by(self, latest) -> Column:
        """Whether no record that still counts can arrive for a window after ``latest``."""
        if latest is None:
            return F.lit(False)
        return add_minutes("window_start", 20) + F.make_dt_interval(secs=F.lit(self.lateness)) < F.lit(latest)

    def _revised(self, spark: SparkSession, reopened: DataFrame, batch_id: int) -> DataFrame:
        """New volumes of windows that an earlier batch has already emitted."""
        if reopened.isEmpty():
            return reopened.limit(0)
        emitted = closed_windows(spark, self.paths, batch_id).withColumnRenamed("volume", "_emitted")
        return reopened.join(emitted, list(KEY)).select(*KEY, (F.col("volume") + F.col("_emitted")).alias("volume"))


def closed_windows(spark: SparkSession, paths: StreamPaths, before: int | None = None) -> DataFrame:
    """The volume of every window closed so far, or by batches below ``before``: the revised one where there is one."""
    tables = [read_if_written(spark, f"{paths.root}/{name}", COUNT_SCHEMA + ", batch int") for name in ("final", "revised")]
    written = tables[0].unionByName(tables[1])
    if before is not None:
        written = written.where(F.col("batch") < before)
    return written.groupBy(*KEY).agg(F.max_by("volume", "batch").alias("volume"))


def last_batch(spark: SparkSession, paths: StreamPaths) -> int | None:
    """Id of the last batch whose progress was written, or None before the first batch."""
    progress = read_if_written(spark, f"{paths.root}/progress", "max_received timestamp_ntz, batch int")
    return progress.agg(F.max("batch")).first()[0]


def flush(spark: SparkSession, paths: StreamPaths, finish: bool = True) -> None:
    """End of a run: with ``finish`` the windows still open count as final until the next run.

    They are kept apart from the windows that the stream closed and replaced by
    every run, since later records can still add to them.
    """
    last = last_batch(spark, paths)
    if last is not None:
        still_open = spark.read.schema(COUNT_SCHEMA).parquet(paths.open_windows(last)).where(F.lit(finish))
        still_open.coalesce(1).write.mode("overwrite").parquet(paths.at_end)


def windows_at_end(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Windows that were still open when the last run finished."""
    return read_if_written(spark, paths.at_end, COUNT_SCHEMA)


def final_volumes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every emitted window with its end time, read from the volume table."""
    emitted = closed_windows(spark, paths).unionByName(windows_at_end(spark, paths))
    return emitted.select(*KEY, add_minutes("window_start", 20).alias("window_end"), "volume")


def dropped_late_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The side output: valid records dropped for arriving too late, per plaza."""
    late = read_if_written(spark, f"{paths.root}/late", "tollgate_id int, late_rows bigint, batch int")
    return late.groupBy("tollgate_id").agg(F.sum("late_rows").alias("late_rows"))


def run_window_stream(
    spark: SparkSession,
    source: str,
    root: str,
    lateness_seconds: int = 7200,
    distinct: bool = False,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    finish: bool = True,
) -> StreamPaths:
    """Run the streaming count over everything available at ``source``, then stop.

    ``root`` holds the stream checkpoint and all outputs; running again with
    the same ``root`` continues where the previous run stopped.  With
    ``finish`` the windows still open at the end are emitted too.
    """
    paths = StreamPaths(root.rstrip("/"))
    stream = read_pass_stream(spark, source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(WindowCounter(paths, lateness_seconds, distinct))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    flush(spark, paths, finish)
    return paths

"""Streaming and incremental jobs over the stored pass records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollcast.functions.time import add_minutes
from tollcast.operators.features import FEATURE_TABLE, join_weather, previous_day_order, previous_window_order, scale
from tollcast.operators.mlp import predict_columns
from tollcast.operators.weather import repair_nearest
from tollcast.plans.models import forecasts_from
from tollcast.session import cut_lineage, files_key, read_if_written, stable_folder
from tollcast.sources.models import load_model
from tollcast.sources.tables import read_passes, read_weather
from tollcast.streaming.upsert import merge_daily_batches
from tollcast.streaming.windows import final_volumes, run_window_stream, windows_at_end

HOUR = 3600


def pass_files(folder: str) -> str:
    """The stored pass records as the source of a stream; the pattern matches a single file and a folder of them."""
    return f"{folder.rstrip('/')}/toll_passes.parque[t]"


def state_folder(spark: SparkSession, job: str, folder: str, *settings) -> str:
    """Where a job keeps its progress on the files that the table has now; changed files start afresh."""
    return stable_folder(spark, job, folder, files_key(read_passes(spark, folder)), *settings)


def stream_window_volumes(
    spark: SparkSession, folder: str, lateness_hours: float = 2, output_dir: str | None = None
) -> DataFrame:
    """Window volumes counted continuously from arriving pass records, dropping records later than the lateness."""
    root = output_dir or state_folder(spark, "stream_window_volumes", folder, lateness_hours)
    paths = run_window_stream(spark, pass_files(folder), root, int(lateness_hours * HOUR))
    return final_volumes(spark, paths)


def stream_distinct_window_volumes(
    spark: SparkSession, folder: str, lateness_hours: float = 2, output_dir: str | None = None
) -> DataFrame:
    """Streaming window volumes in which a re-delivered record counts only on its first qualifying arrival."""
    root = output_dir or state_folder(spark, "stream_distinct_window_volumes", folder, lateness_hours)
    paths = run_window_stream(spark, pass_files(folder), root, int(lateness_hours * HOUR), distinct=True)
    return final_volumes(spark, paths)


def upsert_window_volumes(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The volume table kept current by merging each day's arriving records, late ones included."""
    root = output_dir or state_folder(spark, "upsert_window_volumes", folder)
    return merge_daily_batches(spark, read_passes(spark, folder), root)


def _carry_lag(df: DataFrame, partition: list[str], order, name: str, carry: DataFrame) -> DataFrame:
    """Lag ``volume`` within ``partition``; the first row takes the carried last value of that partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    lagged = df.withColumn(name, F.lag("volume").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    joined = lagged.join(carry.withColumnRenamed("last_volume", "_carry"), partition, "left")
    return joined.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(name))).drop(
        "_first", "_carry"
    )


def _last_values(df: DataFrame, partition: list[str], order) -> DataFrame:
    """The scaled volume of the last row of each partition."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.select(*partition, F.last("volume").over(w).alias("last_volume")).distinct()


def _merge_carry(old: DataFrame, new: DataFrame, partition: list[str]) -> DataFrame:
    """Newer last values replace older ones; partitions without new rows keep theirs."""
    return (
        old.withColumnRenamed("last_volume", "_old")
        .join(new, partition, "full_outer")
        .select(*partition, F.coalesce("last_volume", "_old").alias("last_volume"))
    )


SERIES_KEY = ["tollgate_id", "direction"]
SLOT_KEY = [*SERIES_KEY, "window_hour", "window_minute"]


class ForecastBatches:
    """``foreachBatch`` handler forecasting the windows a batch of final volumes makes available.

    Final windows arrive in time order, so the rows of a batch come after every
    earlier row of their series and slot.  A batch joins only its own windows
    to the readings, scales them with the model's ranges and lags them within
    the batch; the first row of each series (and of each series and time of
    day) takes its previous scaled volume from a small carry table left by the
    previous batch.  Forecasts and carry tables are written to folders named
    by the batch id and overwritten on replay.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str, model_id: int = 1):
        self.out = out
        self.model = load_model(spark, folder, model_id)
        self.weather = cut_lineage(repair_nearest(read_weather(spark, folder)))

    def _carry(self, spark: SparkSession, kind: str, batch_id: int, schema: str) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.out}/carry_{kind}/batch={batch_id - 1}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        scaled, last_series, last_slot = self._forecast(batch, batch_id, f"{self.out}/forecasts/batch={batch_id}")
        _merge_carry(last_series, _last_values(scaled, SERIES_KEY, previous_window_order()), SERIES_KEY).write.mode(
            "overwrite"
        ).parquet(f"{self.out}/carry_series/batch={batch_id}")
        _merge_carry(last_slot, _last_values(scaled, SLOT_KEY, previous_day_order()), SLOT_KEY).write.mode(
            "overwrite"
        ).parquet(f"{self.out}/carry_slot/batch={batch_id}")

    def at_end(self, batch: DataFrame) -> None:
        """Forecast the windows still open at the end of a run; the next run replaces these forecasts."""
        carried = read_if_written(batch.sparkSession, f"{self.out}/carry_series", "batch int").agg(F.max("batch")).first()[0]
        self._forecast(batch, 0 if carried is None else carried + 1, f"{self.out}/at_end")

    def _forecast(self, batch: DataFrame, batch_id: int, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Write the batch's forecasts; return its scaled rows and the values carried from earlier batches."""
        spark, series, slot = batch.sparkSession, SERIES_KEY, SLOT_KEY
        last_series = self._carry(spark, "series", batch_id, "tollgate_id int, direction int, last_volume double")
        last_slot = self._carry(
            spark, "slot", batch_id,
            "tollgate_id int, direction int, window_hour int, window_minute int, last_volume double",
        )
        volumes = batch.select(*series, "window_start", add_minutes("window_start", 20).alias("window_end"), "volume")
        joined = join_weather(volumes, self.weather).withColumn("observed_volume", F.col("volume"))
        scaled = cut_lineage(scale(joined, self.model.ranges))
        lagged = _carry_lag(scaled, series, previous_window_order(), "prev_volume", last_series)
        lagged = _carry_lag(lagged, slot, previous_day_order(), "prev_day_volume", last_slot)
        rows = lagged.select(*FEATURE_TABLE, "window_end", "observed_volume").na.drop("any", subset=list(FEATURE_TABLE))
        scored = predict_columns(rows, self.model.spec, self.model.weights, self.model.features)
        forecasts_from(scored, self.model.volume_range).write.mode("overwrite").parquet(path)
        return scaled, last_series, last_slot


def streaming_forecast(
    spark: SparkSession,
    folder: str,
    model_id: int = 1,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Forecasts appended once per window as soon as its streamed volume is final.

    The window count writes each micro-batch's final windows as one file, so
    every forecast batch holds whole, time-ordered sets of windows.  A forecast
    stands once it is made: a volume revised later does not change it.
    """
    root = output_dir or state_folder(spark, "streaming_forecast", folder, model_id)
    paths = run_window_stream(spark, pass_files(folder), f"{root}/volumes", 2 * HOUR)
    final_schema = "tollgate_id int, direction int, window_start timestamp_ntz, volume bigint"
    reader = spark.readStream.schema(final_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(f"{paths.root}/final/*")
    handler = ForecastBatches(spark, folder, f"{root}/forecast_state", model_id)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{root}/forecast_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    handler.at_end(windows_at_end(spark, paths))
    last = spark.read.parquet(f"{root}/forecast_state/at_end")
    closed = read_if_written(spark, f"{root}/forecast_state/forecasts", last.schema)
    out = closed.select(*last.columns).unionByName(last)
    return out.select("tollgate_id", "direction", "window_start", "window_end", "volume", "forecast")


_QUALIFYING = """
SELECT * FROM toll_passes
WHERE pass_time IS NOT NULL AND tollgate_id >= 1 AND direction IN (0, 1)
  AND date_diff('second', pass_time, received_at) <= 7200
"""

STREAM_WINDOW_VOLUMES_SQL = f"""
SELECT tollgate_id, direction, time_bucket(INTERVAL 20 MINUTE, pass_time) AS window_start,
       time_bucket(INTERVAL 20 MINUTE, pass_time) + INTERVAL 20 MINUTE AS window_end, count(*)::BIGINT AS volume
FROM ({_QUALIFYING}) GROUP BY ALL
"""

STREAM_DISTINCT_WINDOW_VOLUMES_SQL = f"""
WITH f AS (SELECT pass_id, arg_min(struct_pack(pass_time, tollgate_id, direction),
                                   struct_pack(received_at, pass_time, tollgate_id, direction)) AS s
           FROM ({_QUALIFYING}) GROUP BY pass_id)
SELECT s.tollgate_id AS tollgate_id, s.direction AS direction,
       time_bucket(INTERVAL 20 MINUTE, s.pass_time) AS window_start,
       time_bucket(INTERVAL 20 MINUTE, s.pass_time) + INTERVAL 20 MINUTE AS window_end, count(*)::BIGINT AS volume
FROM f GROUP BY ALL
"""

UPSERT_WINDOW_VOLUMES_SQL = """
SELECT tollgate_id, direction, time_bucket(INTERVAL 20 MINUTE, pass_time) AS window_start,
       time_bucket(INTERVAL 20 MINUTE, pass_time) + INTERVAL 20 MINUTE AS window_end, count(*)::BIGINT AS volume,
       max(CAST(received_at AS DATE)) AS last_batch
FROM toll_passes WHERE pass_time IS NOT NULL AND tollgate_id >= 1 AND direction IN (0, 1)
GROUP BY ALL
"""

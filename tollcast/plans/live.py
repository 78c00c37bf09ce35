"""How good the forecasts are that operators really get: replays with what was there in time, and ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollcast.functions.time import add_minutes, window_start
from tollcast.operators.features import SERIES, scale
from tollcast.operators.mlp import predict_columns
from tollcast.operators.passes import is_valid_pass
from tollcast.operators.weather import SENTINEL
from tollcast.plans.features import CUTOFF, in_period
from tollcast.plans.models import forecast_volumes, forecasts_from, period_model
from tollcast.session import cut_lineage, run_folder
from tollcast.sources.models import StoredModel, load_model
from tollcast.sources.tables import MEASURES, read_passes, read_weather
from tollcast.sources.writers import write_table

MINUTES = 20
DAY_MINUTES = 24 * 60
#: Share of volumes that lie below and above a range, and the groups of forecasts that ranges are fitted on.
TAIL = 0.05
GROUPS = 10


def _known_from(received: str) -> Column:
    """The first window that starts after something was received, and so may use it."""
    return add_minutes(window_start(received), MINUTES)


def _latest_known(events: DataFrame, asked: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each row of ``asked`` the largest ``value`` whose ``known_from`` is not after its ``window_start``.

    Both are put in one order in time and the largest value so far is carried
    along, so no row is compared with all others.
    """
    kind = events.schema[value].dataType
    timed = events.select(*keys, F.col("known_from").alias("at"), value, F.lit(None).cast("timestamp_ntz").alias("window_start"))
    questions = asked.select(*keys, F.col("window_start").alias("at"), F.lit(None).cast(kind).alias(value), "window_start")
    so_far = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = timed.unionByName(questions).withColumn(value, F.max(value).over(so_far))
    return both.where(F.col("window_start").isNotNull() & F.col(value).isNotNull()).drop("at")


def live_inputs(passes: DataFrame, weather: DataFrame) -> DataFrame:
    """For every window what was known when it began: the two earlier counts so far, and the last usable reading.

    ``volume`` is the final count.  Windows that lack an input are left out;
    readings that tie give a row each.
    """
    arrived = cut_lineage(
        passes.where(is_valid_pass())
        .select(*SERIES, window_start("pass_time").alias("counted"), "received_at")
        .groupBy(*SERIES, "counted", _known_from("received_at").alias("known_from"))
        .agg(F.count("*").alias("passes"))
    )
    windows = arrived.groupBy(*SERIES, F.col("counted").alias("window_start")).agg(F.sum("passes").alias("volume"))
    time = F.date_format("window_start", "HH:mm").alias("time")
    asked = cut_lineage(windows.withColumn("time", time))
    first = arrived.groupBy(*SERIES, "counted").agg(F.min("known_from").alias("arrived"))

    def earlier(name: str, minutes: int, keys: list[str]) -> DataFrame:
        """The count so far of the latest window that began at least ``minutes`` before and had passes."""
        events = first.select(
            *SERIES, F.date_format("counted", "HH:mm").alias("time"), "counted",
            F.greatest("arrived", add_minutes("counted", minutes)).alias("known_from"),
        )
        latest = _latest_known(events, asked, keys, "counted").select(*SERIES, "window_start", "counted")
        so_far = latest.join(arrived, [*SERIES, "counted"]).where(F.col("known_from") <= F.col("window_start"))
        return so_far.groupBy(*SERIES, "window_start").agg(F.sum("passes").alias(name))

    sound = [F.col(m).isNotNull() & ~F.isnan(m) for m in MEASURES]
    usable = weather.where(F.col("wind_direction") != SENTINEL)
    for condition in sound:
        usable = usable.where(condition)
    slot = F.struct("obs_date", "obs_hour", "issued_at").alias("reading")
    usable = usable.select(slot, *MEASURES, _known_from("issued_at").alias("known_from"), F.lit(0).alias("region"))
    # One region has eight readings and 72 windows a day, so the calendar bounds this order.
    begun = asked.select("window_start", F.lit(0).alias("region")).distinct()
    readings = _latest_known(usable, begun, ["region"], "reading").join(usable.drop("known_from"), ["region", "reading"])
    return (
        asked.drop("time")
        .join(earlier("prev_volume", MINUTES, [*SERIES]), [*SERIES, "window_start"])
        .join(earlier("prev_day_volume", DAY_MINUTES, [*SERIES, "time"]), [*SERIES, "window_start"])
        .join(readings.drop("region", "reading"), "window_start")
    )


def live_forecasts(inputs: DataFrame, model: StoredModel) -> DataFrame:
    """Forecasts of ``live_inputs`` by a stored network, the mean where readings tie."""
    low, high = model.volume_range
    scaled = lambda name: F.when(F.lit(high == low), F.lit(0.0)).otherwise((F.col(name) - low) / ((high - low) or 1.0))
    rows = scale(inputs, model.ranges, list(MEASURES)).withColumns(
        {
            "observed_volume": F.col("volume"),
            "window_end": add_minutes("window_start", MINUTES),
            "prev_volume": scaled("prev_volume"),
            "prev_day_volume": scaled("prev_day_volume"),
        }
    )
    return forecasts_from(predict_columns(rows, model.spec, model.weights, model.features), model.volume_range)


def live_forecast_replay(spark: SparkSession, folder: str, model_id: int = 1, output_dir: str | None = None) -> DataFrame:
    """Every forecast as it would have been made live, beside the one made with all data.

    Late passes and readings not issued yet are left out.  ``forecasts`` and the
    errors of both, ``report``, are written under ``output_dir``, by default a
    new folder for each run.
    """
    root = output_dir or run_folder(spark, "live_forecast_replay")
    model = load_model(spark, folder, model_id)
    live = live_forecasts(live_inputs(read_passes(spark, folder), read_weather(spark, folder)), model)
    full = forecast_volumes(spark, folder, model_id).select(*SERIES, "window_start", F.col("forecast").alias("full_forecast"))
    both = live.withColumnRenamed("forecast", "live_forecast").join(full, [*SERIES, "window_start"], "left")
    out = write_table(
        both.select(*SERIES, "window_start", "window_end", "volume", "live_forecast", "full_forecast"), f"{root}/forecasts"
    )
    error = lambda name: F.sqrt(F.avg(F.pow(F.col("volume") - F.col(name), 2)))
    compared = out.where("full_forecast is not null")
    report = compared.agg(
        F.count("*").alias("windows"), error("live_forecast").alias("live_rmse"), error("full_forecast").alias("full_rmse")
    )
    write_table(report, f"{root}/report")
    return out


def with_ranges(forecasts: DataFrame, past: DataFrame) -> DataFrame:
    """Add ``lower`` and ``upper`` to ``forecasts`` by how far the volumes of ``past`` lay from theirs.

    Errors grow with the volume, so past forecasts are put into groups of equal
    size by height, and each forecast takes the 5th and 95th percentile of the
    errors in its group.  A range always holds its forecast.
    """
    shares = [i / GROUPS for i in range(1, GROUPS)]
    edges = past.agg(F.percentile("forecast", shares)).first()[0]
    if edges is None:
        raise ValueError("there are no past forecasts to fit ranges on")
    group = sum(((F.col("forecast") > edge).cast("int") for edge in sorted(set(edges))), F.lit(0)).alias("_group")
    error = F.col("volume") - F.col("forecast")
    spread = past.groupBy(group).agg(F.percentile(error, [TAIL, 1 - TAIL]).alias("_errors"))
    ranged = forecasts.withColumn("_group", group).join(F.broadcast(spread), "_group")
    return ranged.withColumns(
        {
            "forecast": F.greatest("forecast", F.lit(0.0)),
            "lower": F.greatest(F.lit(0.0), F.col("forecast") + F.least(F.lit(0.0), F.col("_errors")[0])),
            "upper": F.greatest(F.lit(0.0), F.col("forecast") + F.greatest(F.lit(0.0), F.col("_errors")[1])),
        }
    ).drop("_group", "_errors")


def forecast_ranges(spark: SparkSession, folder: str, cutoff: str = CUTOFF, output_dir: str | None = None) -> DataFrame:
    """Forecasts from ``cutoff`` on, each with a range that should hold the volume nine times out of ten.

    The network and the ranges are fitted on what came before.  The table is
    written under ``output_dir``, by default to a new folder for each run.
    """
    root = output_dir or run_folder(spark, "forecast_ranges")
    model, rows = period_model(spark, folder, cutoff)
    forecasts = cut_lineage(
        forecasts_from(predict_columns(rows, model.spec, model.weights, model.features), model.volume_range)
    )
    later, past = forecasts.where(in_period(start=cutoff)), forecasts.where(in_period(end=cutoff))
    out = with_ranges(later, past).select(*SERIES, "window_start", "window_end", "volume", "forecast", "lower", "upper")
    return write_table(out, f"{root}/forecast_ranges")

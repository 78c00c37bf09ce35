"""Forecasts several windows ahead, and how their error grows with the distance.

Opening lanes takes longer than one window.  A forecast starts from an origin
window and feeds each prediction into the next step as the previous volume; the
volume of the day before is already counted for every step.  Nothing counted
after the origin enters its forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollcast.functions.time import add_minutes
from tollcast.operators.features import SERIES, join_weather, scale
from tollcast.operators.mlp import predict_columns
from tollcast.operators.weather import repair_nearest
from tollcast.plans.features import CUTOFF, in_period
from tollcast.plans.models import LABEL, period_model
from tollcast.plans.volumes import stored_volumes
from tollcast.session import cut_lineage
from tollcast.sources.models import StoredModel, load_model
from tollcast.sources.tables import MEASURES, read_weather
from tollcast.sources.writers import write_table

STEPS = 6
WINDOW_MINUTES = 20
ORIGIN = (*SERIES, "origin_start")


def _targets(volumes: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each origin and step: the target window, its count and the scaled count of the last earlier day at that time.

    The count of a target without passes is null, and so is the earlier one if no earlier day has any.
    """
    step = F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("horizon")
    ahead = F.col("origin_start") + F.make_dt_interval(mins=F.col("horizon") * WINDOW_MINUTES)
    wanted = (
        volumes.select(*SERIES, F.col("window_start").alias("origin_start"), step).withColumn("window_start", ahead)
    )
    counted = volumes.select(*SERIES, "window_start", "volume", F.col("volume").alias("scaled"))
    known = scale(counted, ranges.withColumn("column_name", F.regexp_replace("column_name", "^volume$", "scaled")), ["scaled"])
    slots = wanted.select(*SERIES, "window_start").distinct().join(known, [*SERIES, "window_start"], "full_outer")
    earlier_days = (
        Window.partitionBy(*SERIES, F.date_format("window_start", "HH:mm"))
        .orderBy(F.unix_date(F.to_date("window_start")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    slots = slots.withColumn("prev_day_volume", F.last("scaled", ignorenulls=True).over(earlier_days)).drop("scaled")
    return wanted.join(slots, [*SERIES, "window_start"])


def steps_ahead(volumes: DataFrame, weather: DataFrame, model: StoredModel) -> DataFrame:
    """Forecasts for the six windows after every window that has a complete weather reading.

    Each reading of the origin gives a chain of predictions, which ends where no
    earlier day has a count; a forecast is the mean of its origin's chains.
    ``origin_volume`` is the count at the origin.
    """
    joined = join_weather(volumes, weather).dropna(subset=list(MEASURES)).withColumn("origin_volume", F.col("volume"))
    chains = scale(joined, model.ranges).withColumnRenamed("window_start", "origin_start")
    steps = range(1, STEPS + 1)
    days_before = _targets(volumes, model.ranges).groupBy(*ORIGIN).agg(
        *[F.max(F.when(F.col("horizon") == h, F.col("prev_day_volume"))).alias(f"before_{h}") for h in steps],
        *[F.max(F.when(F.col("horizon") == h, F.col("volume"))).alias(f"count_{h}") for h in steps],
    )
    chains = chains.join(days_before, list(ORIGIN)).withColumn("prev_volume", F.col("volume"))
    for h in steps:
        chains = predict_columns(
            chains.withColumn("prev_day_volume", F.col(f"before_{h}")), model.spec, model.weights, model.features, f"step_{h}"
        ).withColumn("prev_volume", F.col(f"step_{h}"))
    low, high = model.volume_range
    means = chains.groupBy(*ORIGIN).agg(
        F.first("origin_volume").alias("origin_volume"),
        *[F.first(f"count_{h}").alias(f"count_{h}") for h in steps],
        *[(F.avg(f"step_{h}") * (high - low) + low).alias(f"step_{h}") for h in steps],
    )
    forecasts = F.array(
        *[F.struct(F.lit(h).alias("horizon"), F.col(f"count_{h}").alias("volume"), F.col(f"step_{h}").alias("forecast")) for h in steps]
    )
    rows = means.select(*ORIGIN, "origin_volume", F.inline(forecasts)).where("forecast is not null")
    start = F.col("origin_start") + F.make_dt_interval(mins=F.col("horizon") * WINDOW_MINUTES)
    return rows.withColumn("window_start", start).withColumn("window_end", add_minutes("window_start", WINDOW_MINUTES))


def multi_step_forecast(spark: SparkSession, folder: str, model_id: int = 1, output_dir: str | None = None) -> DataFrame:
    """Predicted vehicles two to six windows after each window, from what was counted up to it."""
    model = load_model(spark, folder, model_id)
    weather = repair_nearest(read_weather(spark, folder))
    out = steps_ahead(stored_volumes(spark, folder), weather, model).where("horizon >= 2").select(
        *ORIGIN, "horizon", "window_start", "window_end", "volume", "forecast"
    )
    return out if output_dir is None else write_table(out, f"{output_dir}/multi_step_forecasts")


def multi_step_backtest(spark: SparkSession, folder: str, cutoff: str = CUTOFF, output_dir: str | None = None) -> DataFrame:
    """Errors in vehicles one to six windows ahead after ``cutoff``, of a network trained before it.

    ``last_count_rmse`` is the error of repeating the origin's count and
    ``mean_rmse`` that of always forecasting the mean of the training period.
    """
    model, features = period_model(spark, folder, cutoff)
    low, high = model.volume_range
    mean_label = features.filter(in_period("window_start", end=cutoff)).agg(F.avg(LABEL)).first()[0]
    weather = repair_nearest(read_weather(spark, folder))
    ahead = cut_lineage(steps_ahead(stored_volumes(spark, folder), weather, model))
    known = ahead.filter(in_period("origin_start", start=cutoff)).where("volume is not null")

    def rmse(forecast):
        return F.sqrt(F.avg(F.pow(forecast - F.col("volume"), 2)))

    out = known.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("forecasts"),
        rmse(F.col("forecast")).alias("rmse"),
        rmse(F.col("origin_volume")).alias("last_count_rmse"),
        rmse(F.lit(mean_label * (high - low) + low)).alias("mean_rmse"),
    )
    return out if output_dir is None else write_table(out, f"{output_dir}/multi_step_backtest")

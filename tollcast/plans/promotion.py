"""Retraining week by week, and putting in force the network that forecast the past week best."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollcast.operators.features import FEATURES, feature_rows, fit_ranges, scale
from tollcast.operators.mlp import group_key, predict_columns
from tollcast.plans.features import in_period, joined_rows
from tollcast.plans.models import LABEL, TRAIN_STEPS, forecasts_from, net_name, train_network
from tollcast.session import cut_lineage, run_folder
from tollcast.sources.models import copy_models, load_model, put_in_force, store_model
from tollcast.sources.writers import write_table

MONDAYS = (_dt.date(2024, 3, 11), _dt.date(2024, 3, 18), _dt.date(2024, 3, 25))


def weekly_model_promotion(
    spark: SparkSession, folder: str, mondays: Sequence[_dt.date] = MONDAYS, steps: int = TRAIN_STEPS, output_dir: str | None = None
) -> DataFrame:
    """Train a network on every Monday and compare all networks on each following week.

    Each network sees only what came before its Monday, ranges included.  All
    are trained together, then added to the model store ``models`` under
    ``output_dir`` (by default a new folder for each run), which begins with the
    models of ``folder``.  They forecast as they are read back from there.  The
    network with the lowest error of a week is put in force on the next Monday.
    ``mean_rmse`` is the error of always forecasting the mean that a network was
    trained on.
    """
    root = output_dir or run_folder(spark, "weekly_model_promotion")
    store = f"{root}/models"
    joined = joined_rows(spark, folder).withColumn("observed_volume", F.col("volume"))
    ranges = {day: cut_lineage(fit_ranges(joined.where(in_period(end=day.isoformat())))) for day in mondays}
    keep = ("window_end", "observed_volume")
    scaled = [feature_rows(scale(joined, ranges[day]), keep=keep).withColumn("trained_on", F.lit(day)) for day in mondays]
    rows = cut_lineage(reduce(DataFrame.unionByName, scaled))
    before = F.to_date("window_start") < F.col("trained_on")
    train = rows.where(before)
    fit = train_network(train, group_cols=["trained_on"], steps=steps)

    copy_models(spark, folder, store)
    forecasts = []
    for day in mondays:
        weights = fit.weights.get(group_key((day,)))
        if weights is None:
            continue
        model_id = store_model(spark, store, net_name(fit.spec), fit.spec, weights, FEATURES, LABEL, ranges[day])
        model = load_model(spark, store, model_id)
        later = rows.where(~before & (F.col("trained_on") == F.lit(day)))
        found = forecasts_from(predict_columns(later, model.spec, model.weights, model.features), model.volume_range)
        forecasts.append(found.select(F.lit(day).alias("trained_on"), F.lit(model_id).cast("bigint").alias("model_id"), "window_start", "volume", "forecast"))

    means = train.groupBy("trained_on").agg(F.avg("observed_volume").alias("mean"))
    error = lambda guess: F.sqrt(F.avg((F.col("volume") - F.col(guess)) ** 2))
    weekly = (
        reduce(DataFrame.unionByName, forecasts)
        .join(F.broadcast(means), "trained_on")
        .groupBy(F.next_day("window_start", "Mon").alias("decided_on"), "trained_on", "model_id")
        .agg(F.count("*").alias("windows"), error("forecast").alias("rmse"), error("mean").alias("mean_rmse"))
    )
    # One row for each pair of Mondays, so ranking them needs no more than one task.
    best = Window.partitionBy("decided_on").orderBy("rmse", F.desc("trained_on"))
    report = write_table(weekly.withColumn("in_force", F.row_number().over(best) == 1), f"{root}/report")
    put_in_force(spark, store, [(r.decided_on, r.model_id) for r in report.where("in_force").orderBy("decided_on").collect()])
    return report

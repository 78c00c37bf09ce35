"""Stored networks: ``net_models``, ``net_weights`` and ``net_scaling``.

A model's parameters are small (tens to hundreds of numbers), so loading one
collects them to the Spark driver, where they become literals of the scoring
expressions.  Every expected weight must be present exactly once.

A model store is a folder with these tables that only ever grows.  A model is
added weights and ranges first and its row of ``net_models``, a single file,
last: that row is what makes it part of the store, so a write that stops halfway
leaves the earlier models as they were.  ``net_in_force`` records which model
was put into use and when.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.operators.mlp import NetSpec, weights_frame
from tollcast.session import read_if_written
from tollcast.sources.tables import read_table

PARAMETER_TABLES = ("net_weights", "net_scaling")
MODEL_SCHEMA = (
    "model_id bigint, model_name string, hidden_activation string, hidden_sizes array<int>, "
    "feature_names array<string>, label_name string, trained_at timestamp_ntz"
)
WEIGHT_SCHEMA = "model_id bigint, layer int, neuron int, input_index int, weight double"
SCALING_SCHEMA = "model_id bigint, column_name string, min_value double, max_value double"
IN_FORCE_SCHEMA = "decided_on date, model_id bigint, recorded_at timestamp_ntz"
SCHEMAS = {"net_models": MODEL_SCHEMA, "net_weights": WEIGHT_SCHEMA, "net_scaling": SCALING_SCHEMA, "net_in_force": IN_FORCE_SCHEMA}


@dataclass
class StoredModel:
    model_id: int
    name: str
    spec: NetSpec
    weights: np.ndarray
    features: tuple[str, ...]
    label: str
    ranges: DataFrame
    volume_range: tuple[float, float]


def load_model(spark: SparkSession, folder: str, model_id: int) -> StoredModel:
    row = read_table(spark, folder, "net_models").filter(F.col("model_id") == model_id).first()
    if row is None:
        raise KeyError(f"no stored model {model_id}")
    spec = NetSpec.of(len(row.feature_names), row.hidden_sizes, row.hidden_activation)
    stored = (
        read_table(spark, folder, "net_weights")
        .filter(F.col("model_id") == model_id)
        .select("layer", "neuron", "input_index", "weight")
        .distinct()
    )
    # Only a model of the expected size is brought to the Spark driver.
    rows = stored.collect() if stored.count() == spec.n_weights else []
    got = {(r.layer, r.neuron, r.input_index): r.weight for r in rows}
    index = spec.index()
    if len(rows) != len(got) or set(got) != set(index):
        raise ValueError(f"model {model_id}: stored weights do not match its shape; run model_weight_check")
    weights = np.array([got[k] for k in index])
    ranges = (
        read_table(spark, folder, "net_scaling")
        .filter(F.col("model_id") == model_id)
        .select("column_name", "min_value", "max_value")
        .distinct()
    )
    vol = ranges.filter(F.col("column_name") == row.label_name).first()
    if vol is None:
        raise ValueError(f"model {model_id} has no range for {row.label_name}")
    return StoredModel(
        model_id, row.model_name, spec, weights, tuple(row.feature_names), row.label_name, ranges,
        (vol.min_value, vol.max_value),
    )


def _path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}.parquet"


def _rows(spark: SparkSession, store: str, table: str) -> DataFrame:
    return read_if_written(spark, _path(store, table), SCHEMAS[table])


def _append(rows: DataFrame, store: str, table: str) -> None:
    rows.select(*(c.split()[0] for c in SCHEMAS[table].split(", "))).coalesce(1).write.mode("append").parquet(_path(store, table))


def copy_models(spark: SparkSession, folder: str, store: str) -> None:
    """Add to ``store`` all models of ``folder`` whose ids it does not have; a stopped copy is completed by the next one."""
    known = _rows(spark, store, "net_models").select("model_id")
    models = _rows(spark, folder, "net_models").join(known, "model_id", "left_anti")
    if models.isEmpty():
        return
    for table in PARAMETER_TABLES:
        of_new = _rows(spark, folder, table).join(models.select("model_id"), "model_id", "left_semi")
        _append(of_new.subtract(_rows(spark, store, table)), store, table)
    _append(models, store, "net_models")


def store_model(
    spark: SparkSession,
    store: str,
    name: str,
    spec: NetSpec,
    weights: np.ndarray,
    features: Sequence[str],
    label: str,
    ranges: DataFrame,
) -> int:
    """Add a model to ``store`` and return its id, which no model there had before.

    ``ranges`` holds ``column_name``, ``min_value`` and ``max_value``.  Ids left
    behind by a write that stopped are not used again.  One writer at a time.
    """
    used = [_rows(spark, store, table).agg(F.max("model_id")).first()[0] or 0 for table in ("net_models", *PARAMETER_TABLES)]
    model_id = max(used) + 1
    numbered = lambda rows: rows.withColumn("model_id", F.lit(model_id).cast("bigint"))
    _append(numbered(weights_frame(spark, spec, weights)), store, "net_weights")
    _append(numbered(ranges), store, "net_scaling")
    trained_at = _dt.datetime.now().replace(microsecond=0)
    model = (model_id, name, spec.activation, list(spec.sizes[1:-1]), list(features), label, trained_at)
    _append(spark.createDataFrame([model], MODEL_SCHEMA), store, "net_models")
    return model_id


def put_in_force(spark: SparkSession, store: str, decisions: Sequence[tuple[_dt.date, int]]) -> None:
    """Record from which day on which model is used; for one day the last record counts."""
    now = _dt.datetime.now()
    _append(spark.createDataFrame([(day, model_id, now) for day, model_id in decisions], IN_FORCE_SCHEMA), store, "net_in_force")


def model_in_force(spark: SparkSession, store: str, day: _dt.date | None = None) -> int | None:
    """Id of the model in use on ``day``, by default of the latest decision; None before the first one."""
    made = _rows(spark, store, "net_in_force")
    made = made if day is None else made.where(F.col("decided_on") <= F.lit(day))
    last = made.agg(F.max_by("model_id", F.struct("decided_on", "recorded_at"))).first()
    return last[0]

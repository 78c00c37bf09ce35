"""Model jobs: scoring with stored networks, errors, gradients, baselines and training runs."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tollcast.operators.features import FEATURE_TABLE, FEATURES, SERIES
from tollcast.operators.mlp import (
    FitResult,
    NetSpec,
    group_key,
    batch_gradients,
    descend_until,
    fit_each_group,
    fit_mlp,
    forward_numpy,
    predict_columns,
    prepare_examples,
    sgd_epochs,
    weight_rows,
    weights_frame,
)
from tollcast.plans.volumes import WINDOW_VOLUMES_SQL
from tollcast.plans.features import CUTOFF, features_sql, assign_split, feature_table, in_period, ranges_and_features
from tollcast.session import run_folder
from tollcast.sources.models import StoredModel, copy_models, load_model, store_model
from tollcast.sources.tables import read_table
from tollcast.sources.writers import write_table

LABEL = "volume"
KEYS = ("tollgate_id", "direction", "window_start", "obs_hour")
WEIGHT_SCHEMA = "layer int, neuron int, input_index int, weight double"
# Training defaults: Adam with Glorot-uniform starting weights, full batches.
TRAIN_STEPS = 200
STEP_SIZE = {"logistic": 0.03, "tanh": 0.01}


# ---------------------------------------------------------------- scoring


def model_feature_rows(spark: SparkSession, folder: str, model: StoredModel, keep=()) -> DataFrame:
    """Feature rows scaled with the model's stored ranges (lags use that scaled volume)."""
    return feature_table(spark, folder, ranges=model.ranges, keep=keep)


def scored_rows(spark: SparkSession, folder: str, model_id: int = 1, keep=()) -> DataFrame:
    model = load_model(spark, folder, model_id)
    rows = model_feature_rows(spark, folder, model, keep)
    return predict_columns(rows, model.spec, model.weights, model.features)


def score_features(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Feature rows scored by a stored network: scaled label and prediction per row."""
    return scored_rows(spark, folder, model_id).select(*KEYS, LABEL, "prediction")


def score_features_deep_tanh(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows scored by the stored sixteen-layer tanh network (model 2)."""
    return score_features(spark, folder, 2)


def model_features_sql(model_id: int, **inputs) -> str:
    return features_sql(
        ranges_body=f"SELECT column_name, min_value, max_value FROM net_scaling WHERE model_id = {model_id}", **inputs
    )


def score_sql(
    model_id: int,
    hidden_layers: int,
    activation: str,
    features_sql: str | None = None,
    output: str = "f.tollgate_id, f.direction, f.window_start, f.obs_hour, f.volume, a.x AS prediction",
) -> str:
    """DuckDB forward pass over the stored weights, layer by layer as joins and sums.

    ``features_sql`` is a statement yielding the feature rows (by default the
    feature rows scaled with the model's ranges).
    """
    feats = features_sql or model_features_sql(model_id)
    parts = [f"WITH f AS (SELECT row_number() OVER () AS rid, * FROM ({feats}))"]
    x0 = " UNION ALL ".join(f"SELECT rid, {k + 1} AS k, {c}::DOUBLE AS x FROM f" for k, c in enumerate(FEATURES))
    parts.append(f", a0 AS ({x0})")
    for layer in range(1, hidden_layers + 2):
        z = "b.weight + sum(w.weight * x.x)"
        act = "tanh" if (activation == "tanh" and layer <= hidden_layers) else "logistic"
        expr = f"tanh({z})" if act == "tanh" else f"1.0 / (1.0 + exp(-({z})))"
        parts.append(
            f""", a{layer} AS (SELECT x.rid, w.neuron AS k, {expr} AS x
  FROM a{layer - 1} x JOIN net_weights w ON w.model_id = {model_id} AND w.layer = {layer} AND w.input_index = x.k
  JOIN net_weights b ON b.model_id = {model_id} AND b.layer = {layer} AND b.neuron = w.neuron AND b.input_index = 0
  GROUP BY x.rid, w.neuron, b.weight)"""
        )
    parts.append(f"\nSELECT {output} FROM f JOIN a{hidden_layers + 1} a USING (rid)")
    return "".join(parts)


SCORE_FEATURES_SQL = score_sql(1, 2, "logistic")
SCORE_FEATURES_DEEP_TANH_SQL = score_sql(2, 16, "tanh")


def _with_scored(sql: str, tail: str) -> str:
    return f"WITH vol AS ({WINDOW_VOLUMES_SQL}), scored AS ({sql})\n{tail}"


def half_mse_by_series(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Half mean squared error of scaled predictions per series, plus one overall row."""
    s = score_features(spark, folder, model_id)
    sq = F.pow(F.col(LABEL) - F.col("prediction"), 2)
    agg = s.rollup(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"), (F.sum(sq) / (2 * F.count(F.lit(1)))).alias("half_mse"), F.grouping_id().alias("_g")
    )
    return agg.filter(F.col("_g").isin(0, 3)).drop("_g")


HALF_MSE_BY_SERIES_SQL = _with_scored(
    SCORE_FEATURES_SQL,
    """SELECT tollgate_id, direction, count(*)::BIGINT AS rows,
       sum((volume - prediction) ^ 2) / (2 * count(*)) AS half_mse
FROM scored GROUP BY GROUPING SETS ((tollgate_id, direction), ())""",
)


def _unscale(col: str, vmin: float, vmax: float):
    return F.col(col) * F.lit(vmax - vmin) + F.lit(vmin)


def mape_by_series(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Mean absolute percentage error in vehicles per series and overall; zero actuals are skipped."""
    model = load_model(spark, folder, model_id)
    vmin, vmax = model.volume_range
    s = predict_columns(model_feature_rows(spark, folder, model), model.spec, model.weights, model.features)
    actual = _unscale(LABEL, vmin, vmax)
    forecast = _unscale("prediction", vmin, vmax)
    t = s.select(*SERIES, actual.alias("actual"), forecast.alias("forecast"))
    agg = t.rollup(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("actual") == 0, 1)).alias("zero_actuals"),
        F.avg(F.when(F.col("actual") != 0, F.abs(F.col("actual") - F.col("forecast")) / F.abs(F.col("actual")))).alias("mape"),
        F.grouping_id().alias("_g"),
    )
    return agg.filter(F.col("_g").isin(0, 3)).drop("_g")


_VRANGE = "(SELECT {f}(CASE WHEN column_name = 'volume' THEN {c} END) FROM net_scaling WHERE model_id = 1)"
_VMIN = _VRANGE.format(f="max", c="min_value")
_VMAX = _VRANGE.format(f="max", c="max_value")

MAPE_BY_SERIES_SQL = _with_scored(
    SCORE_FEATURES_SQL,
    f"""SELECT tollgate_id, direction, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE actual = 0)::BIGINT AS zero_actuals,
       avg(abs(actual - forecast) / abs(actual)) FILTER (WHERE actual <> 0) AS mape
FROM (SELECT *, volume * ({_VMAX} - {_VMIN}) + {_VMIN} AS actual,
             prediction * ({_VMAX} - {_VMIN}) + {_VMIN} AS forecast FROM scored)
GROUP BY GROUPING SETS ((tollgate_id, direction), ())""",
)


def error_by_slot(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Scaled error of a stored model per time-of-day slot."""
    s = score_features(spark, folder, model_id)
    diff = F.col("prediction") - F.col(LABEL)
    return s.groupBy(F.hour("window_start").alias("window_hour"), F.minute("window_start").alias("window_minute")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(diff * diff) / (2 * F.count(F.lit(1)))).alias("half_mse"),
        F.avg(diff).alias("mean_error"),
    )


ERROR_BY_SLOT_SQL = _with_scored(
    SCORE_FEATURES_SQL,
    """SELECT CAST(hour(window_start) AS INTEGER) AS window_hour, CAST(minute(window_start) AS INTEGER) AS window_minute,
       count(*)::BIGINT AS rows, sum((prediction - volume) ^ 2) / (2 * count(*)) AS half_mse,
       avg(prediction - volume) AS mean_error
FROM scored GROUP BY ALL""",
)


def forecasts_from(scored: DataFrame, volume_range: tuple[float, float]) -> DataFrame:
    """Predicted vehicles per window: unscaled predictions averaged over a window's feature rows."""
    vmin, vmax = volume_range
    f = scored.withColumn("forecast", _unscale("prediction", vmin, vmax))
    return f.groupBy(*SERIES, "window_start").agg(
        F.first("window_end").alias("window_end"),
        F.first("observed_volume").alias("volume"),
        F.avg("forecast").alias("forecast"),
    )


def forecast_volumes(
    spark: SparkSession, folder: str, model_id: int = 1, output_dir: str | None = None, models_dir: str | None = None
) -> DataFrame:
    """The product: predicted vehicles per plaza, direction and window from a stored model, one step ahead.

    The model tables are read from ``models_dir`` where it is given, else from ``folder``.
    """
    model = load_model(spark, models_dir or folder, model_id)
    rows = model_feature_rows(spark, folder, model, keep=("window_end", "observed_volume"))
    scored = predict_columns(rows, model.spec, model.weights, model.features)
    out = forecasts_from(scored, model.volume_range).select(*SERIES, "window_start", "window_end", "volume", "forecast")
    if output_dir is not None:
        return write_table(out, f"{output_dir}/forecasts")
    return out


FORECAST_VOLUMES_SQL = _with_scored(
    SCORE_FEATURES_SQL,
    f"""SELECT s.tollgate_id, s.direction, s.window_start, s.window_start + INTERVAL 20 MINUTE AS window_end,
       any_value(v.volume)::BIGINT AS volume, avg(s.prediction * ({_VMAX} - {_VMIN}) + {_VMIN}) AS forecast
FROM scored s JOIN vol v ON v.tollgate_id = s.tollgate_id AND v.direction = s.direction
 AND v.window_start = s.window_start
GROUP BY s.tollgate_id, s.direction, s.window_start""",
)


def model_weight_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model: expected, present, missing, extra and duplicated weights, and whether ranges are usable."""
    models = read_table(spark, folder, "net_models")
    sizes = models.select(
        "model_id", F.concat(F.array(F.size("feature_names")), "hidden_sizes", F.array(F.lit(1))).alias("sizes")
    )
    layers = sizes.select("model_id", "sizes", F.explode(F.sequence(F.lit(1), F.size("sizes") - 1)).alias("layer"))
    neurons = layers.select(
        "model_id", "sizes", "layer", F.explode(F.sequence(F.lit(1), F.element_at("sizes", F.col("layer") + 1))).alias("neuron")
    )
    expected = neurons.select(
        "model_id", "layer", "neuron", F.explode(F.sequence(F.lit(0), F.element_at("sizes", F.col("layer")))).alias("input_index")
    ).withColumn("_expected", F.lit(1))
    weights = (
        read_table(spark, folder, "net_weights")
        .groupBy("model_id", "layer", "neuron", "input_index")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    entries = expected.join(weights, ["model_id", "layer", "neuron", "input_index"], "full_outer")
    per_model = entries.groupBy("model_id").agg(
        F.count("_expected").alias("expected"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("present"),
        F.count(F.when(F.col("_expected").isNotNull() & F.col("_rows").isNull(), 1)).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("_expected").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("extra"),
        F.count(F.when(F.col("_expected").isNotNull() & (F.col("_rows") > 1), 1)).alias("duplicated"),
    )
    needed = spark.createDataFrame([(c,) for c in ("volume", "precipitation", "pressure", "sea_pressure", "rel_humidity",
                                                   "wind_direction", "wind_speed", "temperature")], "column_name string")
    scaling = read_table(spark, folder, "net_scaling")
    per_col = (
        models.select("model_id")
        .crossJoin(F.broadcast(needed))
        .join(scaling, ["model_id", "column_name"], "left")
        .groupBy("model_id", "column_name")
        .agg(
            F.count("min_value").alias("_n"),
            F.min(F.col("max_value") >= F.col("min_value")).alias("_ordered"),
        )
    )
    ranges_ok = per_col.groupBy("model_id").agg(
        F.min((F.col("_n") == 1) & F.coalesce(F.col("_ordered"), F.lit(False))).alias("ranges_ok")
    )
    out = models.select("model_id").join(per_model, "model_id", "left").join(ranges_ok, "model_id", "left")
    ok = (
        F.col("ranges_ok")
        & (F.col("missing") == 0)
        & (F.col("extra") == 0)
        & (F.col("duplicated") == 0)
    )
    return out.select(
        "model_id", "expected", "present", "missing", "extra", "duplicated", "ranges_ok", ok.alias("ok")
    )


MODEL_WEIGHT_CHECK_SQL = """
WITH s AS (SELECT model_id, [len(feature_names)] || hidden_sizes || [1] AS sizes FROM net_models),
l AS (SELECT model_id, sizes, unnest(range(1, len(sizes))) AS layer FROM s),
n AS (SELECT model_id, sizes, layer, unnest(range(1, sizes[layer + 1] + 1)) AS neuron FROM l),
e AS (SELECT model_id, layer, neuron, unnest(range(0, sizes[layer] + 1)) AS input_index FROM n),
w AS (SELECT model_id, layer, neuron, input_index, count(*) AS c FROM net_weights GROUP BY ALL),
j AS (SELECT coalesce(e.model_id, w.model_id) AS model_id, e.layer IS NOT NULL AS expected_entry, w.c
      FROM e FULL OUTER JOIN w USING (model_id, layer, neuron, input_index)),
k AS (SELECT model_id, count(*) FILTER (WHERE expected_entry)::BIGINT AS expected,
             coalesce(sum(c), 0)::BIGINT AS present,
             count(*) FILTER (WHERE expected_entry AND c IS NULL)::BIGINT AS missing,
             coalesce(sum(c) FILTER (WHERE NOT expected_entry), 0)::BIGINT AS extra,
             count(*) FILTER (WHERE expected_entry AND c > 1)::BIGINT AS duplicated
      FROM j GROUP BY model_id),
cols AS (SELECT unnest(['volume', 'precipitation', 'pressure', 'sea_pressure', 'rel_humidity', 'wind_direction',
                        'wind_speed', 'temperature']) AS column_name),
r AS (SELECT m.model_id, bool_and(coalesce((SELECT count(*) = 1 AND bool_and(max_value >= min_value)
                        FROM net_scaling x WHERE x.model_id = m.model_id AND x.column_name = cols.column_name), false))
             AS ranges_ok
      FROM net_models m CROSS JOIN cols GROUP BY m.model_id)
SELECT m.model_id, k.expected, k.present, k.missing, k.extra, k.duplicated, r.ranges_ok,
       r.ranges_ok AND k.missing = 0 AND k.extra = 0 AND k.duplicated = 0 AS ok
FROM net_models m LEFT JOIN k USING (model_id) LEFT JOIN r USING (model_id)
"""


# ---------------------------------------------------------------- gradients


def _stored_examples(spark: SparkSession, folder: str, model_id: int):
    model = load_model(spark, folder, model_id)
    rows = model_feature_rows(spark, folder, model)
    return model, rows


def mlp_gradient(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Exact full-batch gradient of the half squared error at a stored model's weights."""
    model, rows = _stored_examples(spark, folder, model_id)
    examples = prepare_examples(rows, model.features, LABEL)
    n, _, grad = batch_gradients(examples, model.spec, {group_key(()): model.weights}, model.features, LABEL)[group_key(())]
    examples.unpersist()
    out = [(l, j, k, w, float(g / n)) for (l, j, k, w), g in zip(weight_rows(model.spec, model.weights), grad)]
    return spark.createDataFrame(out, WEIGHT_SCHEMA + ", gradient double")


def _descend(spark, folder, model_id, steps, step_size, state_dir):
    model, rows = _stored_examples(spark, folder, model_id)
    key = group_key(())
    if steps > 0:
        fit = fit_mlp(
            rows, model.features, LABEL, hidden=model.spec.sizes[1:-1], activation=model.spec.activation,
            optimizer="gd", step=step_size, max_iter=steps, start_weights={key: model.weights},
            state_dir=state_dir, save_every=1,
        )
        weights = fit.weights[key]
    else:
        weights = model.weights
    examples = prepare_examples(rows, model.features, LABEL)
    n, loss, _ = batch_gradients(examples, model.spec, {key: weights}, model.features, LABEL)[key]
    examples.unpersist()
    out = [(l, j, k, w, loss / n) for (l, j, k, w) in weight_rows(model.spec, weights)]
    return spark.createDataFrame(out, WEIGHT_SCHEMA + ", loss double")


def gradient_descent_steps(
    spark: SparkSession, folder: str, model_id: int = 1, steps: int = 10, step_size: float = 0.1, state_dir: str | None = None
) -> DataFrame:
    """A fixed number of full-batch gradient-descent steps from a stored model's weights."""
    return _descend(spark, folder, model_id, steps, step_size, state_dir)


def resume_training(
    spark: SparkSession, folder: str, model_id: int = 1, steps: int = 20, stop_after: int = 7, state_dir: str | None = None
) -> DataFrame:
    """Gradient descent stopped after ``stop_after`` steps and resumed from its saved state to ``steps``.

    The state (weights and step count) is saved after every step; the second
    run reads the last saved step and applies only the remaining ones.
    """
    state_dir = state_dir or run_folder(spark, "resume")
    _descend(spark, folder, model_id, stop_after, 0.1, state_dir)
    return _descend(spark, folder, model_id, steps, 0.1, state_dir)


# ---------------------------------------------------------------- baselines


def _cutoff_part(cutoff: str):
    return F.when(in_period("window_start", end=cutoff), "train").otherwise("test")


def mean_baseline_error(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Error of always predicting the mean training label, for the training and test parts."""
    f = feature_table(spark, folder).withColumn("part", _cutoff_part(cutoff))
    mean = f.filter(F.col("part") == "train").agg(F.avg(LABEL).alias("mean_label"))
    d = F.col(LABEL) - F.col("mean_label")
    return (
        f.crossJoin(F.broadcast(mean))
        .groupBy("part")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.first("mean_label").alias("mean_label"),
            (F.sum(d * d) / (2 * F.count(F.lit(1)))).alias("half_mse"),
        )
    )


MEAN_BASELINE_ERROR_SQL = features_sql().replace(
    "SELECT tollgate_id, direction, window_start, obs_hour, precipitation",
    "SELECT *, CASE WHEN window_start < TIMESTAMP '2024-03-25 00:00:00' THEN 'train' ELSE 'test' END AS part FROM (SELECT tollgate_id, direction, window_start, obs_hour, precipitation",
).rstrip() + """)
"""
MEAN_BASELINE_ERROR_SQL = (
    "WITH fp AS (" + MEAN_BASELINE_ERROR_SQL + """),
m AS (SELECT avg(volume) AS mean_label FROM fp WHERE part = 'train')
SELECT part, count(*)::BIGINT AS rows, any_value(m.mean_label) AS mean_label,
       sum((volume - m.mean_label) ^ 2) / (2 * count(*)) AS half_mse
FROM fp CROSS JOIN m GROUP BY part"""
)


def fit_linear(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> np.ndarray:
    """Least-squares coefficients (intercept first); the minimum-norm one when not unique.

    Spark sums the normal equations (X'X and X'y with an intercept column)
    in one aggregation; the Spark driver solves the small system with a
    pseudo-inverse, which gives the minimum-norm minimiser.
    """
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    k = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"a_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xs[i] * y).alias(f"b_{i}") for i in range(k)]
    row = df.agg(*aggs).first()
    a = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = row[f"a_{i}_{j}"] or 0.0
    b = np.array([row[f"b_{i}"] or 0.0 for i in range(k)])
    return np.linalg.pinv(a, rcond=1e-12, hermitian=True) @ b


def linear_baseline_fit(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Least-squares linear regression of the scaled volume on the ten features over the training period."""
    train = feature_table(spark, folder).filter(in_period("window_start", end=cutoff))
    coef = fit_linear(train)
    terms = ["intercept", *FEATURES]
    return spark.createDataFrame([(t, float(c)) for t, c in zip(terms, coef)], "term string, coefficient double")


def linear_predictions(df: DataFrame, coef: np.ndarray, features: Sequence[str] = FEATURES) -> DataFrame:
    z = F.lit(float(coef[0]))
    for c, b in zip(features, coef[1:]):
        z = z + F.lit(float(b)) * F.col(c).cast("double")
    return df.withColumn("prediction", z)


# ---------------------------------------------------------------- training runs


def _errors(scored: DataFrame, by: str, volume_range: tuple[float, float]) -> DataFrame:
    """rows, half_mse (scaled) and mape in vehicles (zero actuals skipped) per ``by``."""
    vmin, vmax = volume_range
    actual = _unscale(LABEL, vmin, vmax)
    forecast = _unscale("prediction", vmin, vmax)
    d = F.col(LABEL) - F.col("prediction")
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(d * d) / (2 * F.count(F.lit(1)))).alias("half_mse"),
        F.avg(F.when(actual != 0, F.abs(actual - forecast) / F.abs(actual))).alias("mape"),
    )


def volume_range(ranges: DataFrame) -> tuple[float, float]:
    r = ranges.filter(F.col("column_name") == "volume").first()
    return float(r.min_value), float(r.max_value)


def train_network(
    rows: DataFrame, hidden=(3, 3), activation="logistic", steps=TRAIN_STEPS, seed=42, group_cols=(), state_dir=None, shared_by=None
) -> FitResult:
    """Train on feature rows with the usual optimiser and step size for the activation."""
    return fit_mlp(
        rows, FEATURES, LABEL, hidden=hidden, activation=activation, step=STEP_SIZE[activation],
        max_iter=steps, seed=seed, group_cols=group_cols, state_dir=state_dir, shared_by=shared_by,
    )


def net_name(spec: NetSpec) -> str:
    return "-".join(map(str, spec.sizes[1:-1])) + f" {spec.activation}"


def train_mlp(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF, hidden=(3, 3), activation: str = "logistic",
    steps: int = TRAIN_STEPS, output_dir: str | None = None, state_dir: str | None = None,
) -> DataFrame:
    """Train a network on the period before ``cutoff`` and return its weights in the stored layout.

    With ``output_dir`` it writes the weights table, a report of train and
    test half squared error, and adds the network to the model store ``models``,
    which begins with the models of ``folder``.  Progress is saved in ``state_dir`` (a fresh
    folder under the checkpoint folder by default) so a stopped run resumes.
    """
    ranges, f = ranges_and_features(spark, folder)
    train = f.filter(in_period("window_start", end=cutoff))
    fit = train_network(train, hidden, activation, steps, state_dir=state_dir)
    w = fit.weights[group_key(())]
    weights = weights_frame(spark, fit.spec, w)
    if output_dir is not None:
        scored = predict_columns(f.withColumn("part", _cutoff_part(cutoff)), fit.spec, w, FEATURES)
        d = F.col(LABEL) - F.col("prediction")
        report = scored.groupBy("part").agg(
            F.count(F.lit(1)).alias("rows"), (F.sum(d * d) / (2 * F.count(F.lit(1)))).alias("half_mse")
        )
        write_table(report, f"{output_dir}/train_report")
        copy_models(spark, folder, f"{output_dir}/models")
        store_model(spark, f"{output_dir}/models", net_name(fit.spec), fit.spec, w, FEATURES, LABEL, ranges)
        return write_table(weights, f"{output_dir}/weights")
    return weights


def train_mlp_deep_tanh(spark: SparkSession, folder: str, cutoff: str = CUTOFF, output_dir: str | None = None) -> DataFrame:
    """Train sixteen hidden layers of three tanh neurons feeding a logistic output (217 weights)."""
    return train_mlp(spark, folder, cutoff, hidden=(3,) * 16, activation="tanh", output_dir=output_dir)


def predict_groups(
    df: DataFrame, spec: NetSpec, weights: dict[str, np.ndarray], features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Score each row with its own group's network (per-series or per-origin models)."""
    feats, groups = list(features), list(group_cols)
    w_b = df.sparkSession.sparkContext.broadcast(weights)
    schema = StructType([*df.schema.fields, StructField("prediction", DoubleType())])

    def task(batches):
        wmap = w_b.value
        for pdf in batches:
            pred = np.full(len(pdf), np.nan)
            if len(pdf):
                for key, idx in pdf.groupby(groups, dropna=False, sort=False).indices.items():
                    key = key if isinstance(key, tuple) else (key,)
                    w = wmap.get(group_key(key))
                    if w is not None:
                        x = pdf[feats].to_numpy(dtype=float)[idx]
                        pred[idx] = forward_numpy(spec, w, x)[-1][:, 0]
            yield pdf.assign(prediction=pred)

    return df.mapInPandas(task, schema)


def train_mlp_per_series(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF, steps: int = TRAIN_STEPS, output_dir: str | None = None
) -> DataFrame:
    """One small network per plaza and direction, all trained in one Spark job.

    Every series is trained by the task that holds its rows, so no series waits
    for another or changes its weights.
    """
    train = feature_table(spark, folder).filter(in_period("window_start", end=cutoff))
    weights = fit_each_group(train, FEATURES, LABEL, SERIES, step=STEP_SIZE["logistic"], max_iter=steps)
    return write_table(weights, f"{output_dir or run_folder(spark, 'series_weights')}/series_weights")


def train_until_error(
    spark: SparkSession, folder: str, step: float = 0.1, tol: float = 0.1, max_epochs: int = 2000, output_dir: str | None = None
) -> DataFrame:
    """Train until the error over all training rows is at most ``tol``, and show both errors after every epoch.

    ``start_weights``, ``weights`` and ``errors`` are written under
    ``output_dir``, by default a new folder for each run.
    """
    root = output_dir or run_folder(spark, "train_until_error")
    rows = assign_split(feature_table(spark, folder))
    descent = descend_until(rows, FEATURES, LABEL, "split", step=step, tol=tol, max_epochs=max_epochs)
    write_table(weights_frame(spark, descent.spec, descent.start), f"{root}/start_weights")
    write_table(weights_frame(spark, descent.spec, descent.weights), f"{root}/weights")
    errors = spark.createDataFrame(descent.errors, "epoch int, train_half_mse double, valid_half_mse double")
    return write_table(errors, f"{root}/errors")


def train_mlp_reference_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row updates from uniform starting weights, step 0.1, until epoch error 0.1 or 2000 epochs."""
    split = assign_split(feature_table(spark, folder))
    train = split.filter(F.col("split") == "train")
    spec, w, epochs, _ = sgd_epochs(train, FEATURES, LABEL)
    scored = predict_columns(split, spec, w, FEATURES)
    d = F.col(LABEL) - F.col("prediction")
    e = scored.groupBy("split").agg((F.sum(d * d) / (2 * F.count(F.lit(1)))).alias("h")).collect()
    errs = {r.split: r.h for r in e}
    return spark.createDataFrame(
        [(epochs, errs.get("train"), errs.get("valid"))], "epochs int, train_half_mse double, valid_half_mse double"
    )


def holdout_report(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Train on 80% of feature rows (seeded exact split) and report error on both parts."""
    ranges, rows = ranges_and_features(spark, folder)
    split = assign_split(rows.select(*FEATURE_TABLE))
    fit = train_network(split.filter(F.col("split") == "train"))
    w = fit.weights[group_key(())]
    scored = predict_columns(split, fit.spec, w, FEATURES)
    report = _errors(scored, "split", volume_range(ranges)).select("split", "rows", "half_mse", "mape")
    if output_dir is not None:
        write_table(weights_frame(spark, fit.spec, w), f"{output_dir}/weights")
        return write_table(report, f"{output_dir}/holdout_report")
    return report


def period_model(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> tuple[StoredModel, DataFrame]:
    """A network trained and scaled on the period before ``cutoff``, not stored yet, and all feature rows."""
    ranges, f = ranges_and_features(spark, folder, cutoff)
    fit = train_network(f.filter(in_period("window_start", end=cutoff)))
    weights = fit.weights[group_key(())]
    return StoredModel(0, net_name(fit.spec), fit.spec, weights, FEATURES, LABEL, ranges, volume_range(ranges)), f


def train_store_forecast(spark: SparkSession, folder: str, cutoff: str = CUTOFF, output_dir: str | None = None) -> DataFrame:
    """Train on the period before ``cutoff``, store the network beside the earlier ones and forecast the rest with it.

    ``models`` under ``output_dir`` (a new folder for each run by default)
    is the model store, which grows by one network with each run there;
    ``forecasts`` is the result.  The forecast uses the
    network as it is read back from these tables.
    """
    root = output_dir or run_folder(spark, "train_store_forecast")
    trained, f = period_model(spark, folder, cutoff)
    copy_models(spark, folder, f"{root}/models")
    model_id = store_model(spark, f"{root}/models", trained.name, trained.spec, trained.weights, FEATURES, LABEL, trained.ranges)
    model = load_model(spark, f"{root}/models", model_id)
    scored = predict_columns(f.filter(in_period("window_start", start=cutoff)), model.spec, model.weights, model.features)
    out = forecasts_from(scored, model.volume_range).withColumn("model_id", F.lit(model_id).cast("bigint"))
    return write_table(
        out.select(*SERIES, "window_start", "window_end", "model_id", "volume", "forecast"), f"{root}/forecasts"
    )


def test_period_evaluation(spark: SparkSession, folder: str, cutoff: str = CUTOFF, output_dir: str | None = None) -> DataFrame:
    """Train before ``cutoff`` and test after it, scaling both with ranges fitted on the training period."""
    model, f = period_model(spark, folder, cutoff)
    scored = predict_columns(f.withColumn("part", _cutoff_part(cutoff)), model.spec, model.weights, model.features)
    report = _errors(scored, "part", model.volume_range).select("part", "rows", "half_mse", "mape")
    if output_dir is not None:
        write_table(weights_frame(spark, model.spec, model.weights), f"{output_dir}/weights")
        return write_table(report, f"{output_dir}/test_period_report")
    return report


# Network shapes compared with the baselines: name, hidden layers, activation.
COMPARED_NETWORKS = (
    ("mlp_2x3_logistic", (3, 3), "logistic"),
    ("mlp_16x3_tanh", (3,) * 16, "tanh"),
    ("mlp_1x8_logistic", (8,), "logistic"),
)


def compare_models(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Test error of the mean, a linear regression and three network shapes on the same periods."""
    ranges, f = ranges_and_features(spark, folder)
    f = f.withColumn("part", _cutoff_part(cutoff))
    train = f.filter(F.col("part") == "train")
    test = f.filter(F.col("part") == "test")
    vr = volume_range(ranges)
    mean_label = train.agg(F.avg(LABEL)).first()[0]
    scored = [("mean", test.withColumn("prediction", F.lit(float(mean_label))))]
    scored.append(("linear", linear_predictions(test, fit_linear(train))))
    # The three networks are independent Spark jobs; submitting them from
    # separate driver threads lets their steps share the cluster.
    with ThreadPoolExecutor(max_workers=len(COMPARED_NETWORKS)) as pool:
        fits = list(pool.map(lambda cfg: train_network(train, cfg[1], cfg[2]), COMPARED_NETWORKS))
    for (name, _, _), fit in zip(COMPARED_NETWORKS, fits):
        scored.append((name, predict_columns(test, fit.spec, fit.weights[group_key(())], FEATURES)))
    parts = [_errors(s.withColumn("config", F.lit(n)), "config", vr) for n, s in scored]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "config", F.col("rows").alias("test_rows"), F.col("half_mse").alias("test_half_mse"), F.col("mape").alias("test_mape")
    )


def rolling_origin_evaluation(
    spark: SparkSession, folder: str, first_day: str = "2024-03-25", last_day: str = "2024-03-31", steps: int = TRAIN_STEPS
) -> DataFrame:
    """Retrain for each test day on everything before it, and test on that day.

    Every feature row lists the days whose networks it trains, so one training
    run fits all daily networks together and reads each row once per step.
    """
    f = feature_table(spark, folder).withColumn("_day", F.to_date("window_start"))
    d0, d1 = _dt.date.fromisoformat(first_day), _dt.date.fromisoformat(last_day)
    origins = F.sequence(F.greatest(F.date_add("_day", 1), F.lit(d0)), F.lit(d1))
    train = f.filter(F.col("_day") < F.lit(d1)).withColumn("test_days", origins)
    test = f.filter((F.col("_day") >= F.lit(d0)) & (F.col("_day") <= F.lit(d1))).withColumn("test_day", F.col("_day"))
    fit = train_network(train, shared_by="test_days", steps=steps)
    means = train.select(LABEL, F.explode("test_days").alias("test_day")).groupBy("test_day").agg(F.count(F.lit(1)).alias("train_rows"), F.avg(LABEL).alias("_mean"))
    scored = predict_groups(test, fit.spec, fit.weights, FEATURES, ["test_day"]).join(means, "test_day")
    d = F.col(LABEL) - F.col("prediction")
    m = F.col(LABEL) - F.col("_mean")
    return scored.groupBy("test_day").agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        (F.sum(d * d) / (2 * F.count(F.lit(1)))).alias("test_half_mse"),
        (F.sum(m * m) / (2 * F.count(F.lit(1)))).alias("mean_half_mse"),
    )


def forecast_error_by_day(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """A stored model's error per calendar day and series, to see accuracy drift after training.

    Per (window date, tollgate_id, direction) over the scored feature rows:
    rows, half_mse on scaled values and mape in vehicles (zero actuals skipped).
    """
    model = load_model(spark, folder, model_id)
    vmin, vmax = model.volume_range
    s = predict_columns(model_feature_rows(spark, folder, model), model.spec, model.weights, model.features)
    actual = _unscale(LABEL, vmin, vmax)
    forecast = _unscale("prediction", vmin, vmax)
    d = F.col(LABEL) - F.col("prediction")
    return s.groupBy(F.to_date("window_start").alias("window_date"), *SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(d * d) / (2 * F.count(F.lit(1)))).alias("half_mse"),
        F.avg(F.when(actual != 0, F.abs(actual - forecast) / F.abs(actual))).alias("mape"),
    )


FORECAST_ERROR_BY_DAY_SQL = _with_scored(
    SCORE_FEATURES_SQL,
    f"""SELECT CAST(window_start AS DATE) AS window_date, tollgate_id, direction, count(*)::BIGINT AS rows,
       sum((volume - prediction) ^ 2) / (2 * count(*)) AS half_mse,
       avg(abs(actual - forecast) / abs(actual)) FILTER (WHERE actual <> 0) AS mape
FROM (SELECT *, volume * ({_VMAX} - {_VMIN}) + {_VMIN} AS actual,
             prediction * ({_VMAX} - {_VMIN}) + {_VMIN} AS forecast FROM scored)
GROUP BY ALL""",
)

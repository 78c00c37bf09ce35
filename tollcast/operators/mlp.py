"""A fully connected regressor: scoring with column expressions, training with Spark-summed gradients.

Layout of the weights (shared with the stored ``net_weights`` table): layer
``l`` = 1 .. H + 1, neuron ``j`` = 1 .. s_l, input ``k`` = 0 .. s_(l-1), where
input 0 is the bias and input k is the k-th output of layer l - 1 (the k-th
feature for layer 1).  Hidden layers share one activation, logistic or tanh;
the single output neuron is always logistic.

Scoring is one ``select`` per layer, so it runs inside whole-stage codegen.
Training is full-batch.  The examples are packed into arrays once and stay in
memory; each step is one Spark job in which every task sums the loss and
gradient of its rows with NumPy.  Only these sums (one per weight, model and
task) reach the Spark driver, which adds them and applies the update.  The result depends on partitioning only through the order
of floating-point additions.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tollcast import __version__
from tollcast.functions.numeric import activation as activation_column
from tollcast.functions.numeric import logistic
from tollcast.session import checkpoint_dir, read_if_written


WEIGHT_COLUMNS = "layer int, neuron int, input_index int, weight double"
#: Examples that are worth a task of their own, and the most that one task passes over in a training step.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 5_000, 250_000
#: Examples that are sorted into groups at once, and the most that lie in a block.
SORTED_ROWS, BLOCK_ROWS = 100_000, 10_000


@dataclass(frozen=True)
class NetSpec:
    """Layer sizes ``(inputs, *hidden, 1)`` and the hidden activation."""

    sizes: tuple[int, ...]
    activation: str = "logistic"

    @staticmethod
    def of(n_inputs: int, hidden: Sequence[int], activation: str = "logistic") -> "NetSpec":
        return NetSpec((int(n_inputs), *[int(h) for h in hidden], 1), activation)

    @property
    def layers(self) -> int:
        return len(self.sizes) - 1

    def index(self) -> list[tuple[int, int, int]]:
        """(layer, neuron, input_index) of every weight, in flat-vector order."""
        out = []
        for layer in range(1, len(self.sizes)):
            for neuron in range(1, self.sizes[layer] + 1):
                for k in range(self.sizes[layer - 1] + 1):
                    out.append((layer, neuron, k))
        return out

    @property
    def n_weights(self) -> int:
        return sum(self.sizes[i] * (self.sizes[i - 1] + 1) for i in range(1, len(self.sizes)))

    def matrices(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into one (s_l, s_(l-1) + 1) matrix per layer."""
        mats, at = [], 0
        for i in range(1, len(self.sizes)):
            rows, cols = self.sizes[i], self.sizes[i - 1] + 1
            mats.append(np.asarray(flat[at : at + rows * cols], dtype=float).reshape(rows, cols))
            at += rows * cols
        return mats


def initial_weights(spec: NetSpec, init: str = "glorot", seed: int = 42) -> np.ndarray:
    """Starting weights: Glorot-uniform with zero biases, or uniform in [0, 1) everywhere."""
    rng = np.random.default_rng(seed)
    if init == "uniform":
        return rng.uniform(0.0, 1.0, spec.n_weights)
    parts = []
    for i in range(1, len(spec.sizes)):
        fan_in, fan_out = spec.sizes[i - 1], spec.sizes[i]
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        w = rng.uniform(-limit, limit, (fan_out, fan_in))
        parts.append(np.hstack([np.zeros((fan_out, 1)), w]).ravel())
    return np.concatenate(parts)


def _act(name: str, z: np.ndarray) -> np.ndarray:
    """The activation of ``z``, written in its place."""
    if name == "tanh":
        return np.tanh(z, out=z)
    with np.errstate(over="ignore"):
        np.exp(np.negative(z, out=z), out=z)
    z += 1.0
    return np.divide(1.0, z, out=z)


def _act_grad(name: str, a: np.ndarray) -> np.ndarray:
    return 1.0 - a * a if name == "tanh" else a * (1.0 - a)


def forward_numpy(spec: NetSpec, flat: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
    """Activations of every layer (inputs first) for a batch ``x`` of shape (n, inputs)."""
    acts = [x]
    mats = spec.matrices(flat)
    for i, w in enumerate(mats):
        z = acts[-1] @ w[:, 1:].T + w[:, 0]
        last = i == len(mats) - 1
        acts.append(_act("logistic" if last else spec.activation, z))
    return acts


def loss_and_gradient(spec: NetSpec, flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum of half squared errors over the batch and its gradient (not divided by n)."""
    mats = spec.matrices(flat)
    acts = [x.T]  # one line per neuron: NumPy is much faster along long lines
    for i, w in enumerate(mats):
        acts.append(_act("logistic" if i == len(mats) - 1 else spec.activation, w[:, 1:] @ acts[-1] + w[:, :1]))
    out = acts[-1]
    err = out - y
    loss = 0.5 * float(err[0] @ err[0])
    delta = err * _act_grad("logistic", out)
    grads = [None] * len(mats)
    for i in range(len(mats) - 1, -1, -1):
        prev = acts[i]
        grads[i] = np.hstack([delta.sum(axis=1)[:, None], delta @ prev.T])
        if i > 0:
            delta = mats[i][:, 1:].T @ delta
            delta *= _act_grad(spec.activation, prev)
    return loss, np.concatenate([g.ravel() for g in grads])


def updated(
    optimizer: str, step: float, t: int, w: np.ndarray, m: np.ndarray, v: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights and Adam's two moments after step ``t`` (from 1); ``"gd"`` is plain descent and keeps no moments."""
    if optimizer == "gd":
        return w - step * gradient, m, v
    m = 0.9 * m + 0.1 * gradient
    v = 0.999 * v + 0.001 * gradient * gradient
    return w - step * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8), m, v


def start_at_mean(spec: NetSpec, flat: np.ndarray, mean_label: float) -> np.ndarray:
    """``flat`` with the output bias at the logit of the mean label, so training starts from the mean forecast."""
    p = min(max(float(mean_label), 1e-6), 1 - 1e-6)
    out = flat.copy()
    out[spec.n_weights - (spec.sizes[-2] + 1)] = np.log(p / (1 - p))
    return out


def group_key(values) -> str:
    """JSON text of a group's values; dates and other non-JSON values are written as text."""
    return json.dumps([None if v is None else (v.item() if hasattr(v, "item") else v) for v in values], default=str)


def packed_examples(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    group_cols: Sequence[str] = (),
    norm: dict[str, tuple[np.ndarray, np.ndarray]] | None = None,
    rows: int | None = None,
    shared_by: str | None = None,
) -> RDD:
    """The rows as blocks ``(group keys, inputs, labels)`` of NumPy arrays, for many passes of training.

    A block holds rows of the same group, or with the array column
    ``shared_by`` rows that belong to the same groups.  Inputs are standardised
    by ``norm``, which maps the first of these groups to their (mean, std).
    With ``rows``, the number of examples, the blocks lie in as few partitions
    as keep all cores busy with tasks of a useful size.
    """
    feats, groups, norm = list(features), list(group_cols), norm or {}

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for pdf in batches:
            if len(pdf):
                held.append(pdf)
            if sum(map(len, held)) >= SORTED_ROWS:
                yield pd.concat(held, ignore_index=True)
                held = []
        if held:
            yield pd.concat(held, ignore_index=True)

    def parts(pdf: pd.DataFrame) -> Iterator[tuple[list[str], pd.DataFrame]]:
        if shared_by is not None:
            for members, part in pdf.groupby(pdf[shared_by].map(tuple), sort=False):
                yield [group_key((member,)) for member in members], part
        elif groups:
            for key, part in pdf.groupby(groups, dropna=False, sort=False):
                yield [group_key(key if isinstance(key, tuple) else (key,))], part
        else:
            yield [group_key(())], pdf

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in gather(batches):
            for names, part in parts(pdf):
                x, y = part[feats].to_numpy(dtype=float), part[label].to_numpy(dtype=float)
                if names and names[0] in norm:
                    x = (x - norm[names[0]][0]) / norm[names[0]][1]
                cuts = [slice(at, at + BLOCK_ROWS) for at in range(0, len(y), BLOCK_ROWS)]
                # One line per input, as the gradient reads them.
                blocks = [(names, x[cut].tobytes(order="F"), y[cut].tobytes()) for cut in cuts]
                yield pd.DataFrame(blocks, columns=["names", "x", "y"])

    def unpack(row: Row) -> tuple[tuple[str, ...], np.ndarray, np.ndarray]:
        y = np.frombuffer(row.y)
        return tuple(row.names), np.frombuffer(row.x).reshape(len(feats), len(y)).T, y

    table = examples.select(*dict.fromkeys([*groups, *([shared_by] if shared_by else []), *feats, label]))
    if rows is not None:
        cores = min(examples.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / LEAST_TASK_ROWS))
        table = table.coalesce(max(cores, math.ceil(rows / MOST_TASK_ROWS), 1))
    return table.mapInPandas(pack, "names array<string>, x binary, y binary").rdd.map(unpack)


def block_gradients(blocks: RDD, spec: NetSpec, weights: dict[str, np.ndarray]) -> dict[str, tuple[int, float, np.ndarray]]:
    """Row count, summed half squared error and summed gradient per group of :func:`packed_examples`.

    Each task reduces its blocks to ``n_weights + 2`` numbers per group, which
    are added in the order of the partitions.
    """

    def add(sums: dict, name: str, n: int, loss: float, gradient: np.ndarray) -> None:
        before = sums.get(name, (0, 0.0, 0.0))
        sums[name] = (before[0] + n, before[1] + loss, before[2] + gradient)

    def task(part: Iterator[tuple[tuple[str, ...], np.ndarray, np.ndarray]]) -> Iterator[tuple]:
        sums: dict[str, tuple] = {}
        for names, x, y in part:
            for name in names:
                if name in weights:
                    add(sums, name, len(y), *loss_and_gradient(spec, weights[name], x, y))
        return ((name, *found) for name, found in sums.items())

    total: dict[str, tuple[int, float, np.ndarray]] = {}
    for found in blocks.mapPartitions(task).collect():
        add(total, *found)
    return total


def batch_gradients(
    examples: DataFrame,
    spec: NetSpec,
    weights: dict[str, np.ndarray],
    features: Sequence[str],
    label: str,
    group_cols: Sequence[str] = (),
    norm: dict[str, tuple[np.ndarray, np.ndarray]] | None = None,
) -> dict[str, tuple[int, float, np.ndarray]]:
    """Row count, summed half squared error and summed gradient per model group, in one pass over a table.

    ``weights`` maps a group key (JSON of the group values, ``"[]"`` without
    groups) to that group's flat weight vector.  ``norm`` optionally maps a
    group to (mean, std) of the inputs, which are then standardised before the
    network sees them.
    """
    return block_gradients(packed_examples(examples, features, label, group_cols, norm), spec, weights)


def _state_table(step: int, weights: dict, m: dict, v: dict) -> pa.Table:
    rows = [
        {"step": step, "group_key": gk, "kind": kind, "idx": i, "value": float(x)}
        for kind, store in (("w", weights), ("m", m), ("v", v))
        for gk, vec in store.items()
        for i, x in enumerate(vec)
    ]
    kinds = {"step": pa.int32(), "group_key": pa.string(), "kind": pa.string(), "idx": pa.int32(), "value": pa.float64()}
    return pa.Table.from_pylist(rows, schema=pa.schema(kinds))


STATE_SCHEMA = "step int, group_key string, kind string, idx int, value double"


def save_state(spark: SparkSession, state_dir: str, step: int, weights: dict, m: dict, v: dict) -> None:
    """Append the state after ``step`` steps to the state table (one Spark write, atomic on commit)."""
    spark.createDataFrame(_state_table(step, weights, m, v), STATE_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{state_dir}/state"
    )


def load_state(spark: SparkSession, state_dir: str, n_weights: int):
    """The latest saved (step, weights, m, v), or None when nothing was saved."""
    table = read_if_written(spark, f"{state_dir}/state", STATE_SCHEMA)
    last = table.agg(F.max("step")).first()[0]
    if last is None:
        return None
    stores = {"w": {}, "m": {}, "v": {}}
    for r in table.filter(F.col("step") == last).collect():
        stores[r.kind].setdefault(r.group_key, np.zeros(n_weights))[r.idx] = r.value
    return last, stores["w"], stores["m"], stores["v"]


@dataclass
class FitResult:
    spec: NetSpec
    weights: dict[str, np.ndarray]
    steps: int
    loss: dict[str, float]


def run_key(examples: DataFrame, settings, starts) -> str:
    """A name for a training run: library version, settings and an order-independent fingerprint of its rows.

    Rerunning the same training on the same rows finds the same folder and
    resumes from its saved state; other rows or settings start afresh.
    """
    h = F.xxhash64(*examples.columns)
    row = examples.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(h).alias("x"),
        F.sum(F.pmod(h, F.lit(2147483647)).cast("decimal(38,0)")).alias("s"),
    ).first()
    text = json.dumps([__version__, repr(settings), starts, row.n, row.x, str(row.s)], default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def prepare_examples(df: DataFrame, features: Sequence[str], label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Training rows kept in memory (spilling to disk) for the many passes of training.

    Callers pass frames read from stored tables (the feature jobs store their
    output in the checkpoint folder), so a cached block lost with an executor
    is rebuilt from those files, not from the pass records.
    """
    cols = list(dict.fromkeys([*group_cols, *features, label]))
    examples = df.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    examples.count()
    return examples


def fit_mlp(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    hidden: Sequence[int] = (3, 3),
    activation: str = "logistic",
    optimizer: str = "adam",
    init: str = "glorot",
    step: float = 0.1,
    max_iter: int = 200,
    seed: int = 42,
    group_cols: Sequence[str] = (),
    start_weights: dict[str, np.ndarray] | None = None,
    state_dir: str | None = None,
    save_every: int = 10,
    standardize: bool | None = None,
    tol: float | None = None,
    shared_by: str | None = None,
) -> FitResult:
    """Full-batch training of one network per group (one overall network without groups).

    ``optimizer`` is ``"adam"`` (Kingma and Ba) or ``"gd"`` (plain gradient
    descent).  Every group starts from the same seeded weights and is updated
    only from its own rows, so groups are independent.  Progress is appended
    to ``state_dir`` every ``save_every`` steps; a rerun with the same
    ``state_dir`` resumes after the last saved step and never repeats one.
    With ``tol``, training ends after the first step that leaves the mean half
    squared error of every group at or below it, or after ``max_iter`` steps.
    Without ``state_dir`` the folder is named by :func:`run_key` under the
    checkpoint folder, so simply rerunning a stopped training resumes it.

    With ``standardize`` (the default when no start weights are given) each
    group trains on inputs shifted and scaled by its own mean and standard
    deviation, with the output bias starting at the logit of its mean label;
    the shift and scale are folded into the first layer at the end, so the
    returned weights act on the raw inputs exactly as the network is defined.

    Groups that have rows in common are given by ``shared_by`` in place of
    ``group_cols``: an array column that lists the groups of each row.  Such a
    row is kept and read once for all of them.
    """
    spark = df.sparkSession
    spec = NetSpec.of(len(features), hidden, activation)
    if shared_by is not None and group_cols:
        raise ValueError("give either group_cols or shared_by")
    examples = prepare_examples(df, features, label, [shared_by] if shared_by else group_cols)
    members = examples
    if shared_by is not None:
        group_cols = ["_group"]
        members = examples.withColumn("_group", F.explode(shared_by))
    if standardize is None:
        standardize = start_weights is None
    stats_aggs = [F.count(F.lit(1)).alias("_n"), F.avg(label).alias("_y")]
    for i, c in enumerate(features):
        stats_aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_pop(c).alias(f"_s{i}")]
    stats = members.groupBy(*group_cols).agg(*stats_aggs).collect()
    if not any(r["_n"] for r in stats):
        raise ValueError("there are no rows to train on")
    keys = [group_key(tuple(r[c] for c in group_cols)) for r in stats]
    norm: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    if standardize:
        for r, k in zip(stats, keys):
            mu = np.array([r[f"_m{i}"] for i in range(len(features))], dtype=float)
            sd = np.array([r[f"_s{i}"] or 0.0 for i in range(len(features))], dtype=float)
            norm[k] = (mu, np.where(sd > 0, sd, 1.0))
    # Shared rows lie on one scale for all groups, from which each group's own differs by a shift and a factor.
    scales, own = norm, {}
    if shared_by is not None and standardize:
        mean, std = (np.mean(values, axis=0) for values in zip(*norm.values()))
        scales = dict.fromkeys(keys, (mean, std))
        own = {k: ((mu - mean) / std, sd / std) for k, (mu, sd) in norm.items()}
    if start_weights is None:
        base = initial_weights(spec, init, seed)
        weights = {k: base.copy() for k in keys}
        if standardize:
            weights = {k: start_at_mean(spec, base, r["_y"]) for r, k in zip(stats, keys)}
    else:
        weights = {k: np.asarray(start_weights[k], dtype=float).copy() for k in keys}
    m = {k: np.zeros(spec.n_weights) for k in keys}
    v = {k: np.zeros(spec.n_weights) for k in keys}
    done = 0
    if state_dir is None:
        settings = (spec, optimizer, init, step, max_iter, seed, tuple(group_cols), standardize, tuple(features), label, tol)
        starts = None if start_weights is None else {k: np.asarray(w).tolist() for k, w in start_weights.items()}
        state_dir = f"{checkpoint_dir(spark)}/tollcast/training/{run_key(examples, settings, starts)}"
    saved = load_state(spark, state_dir, spec.n_weights)
    if saved is not None:
        done, weights, m, v = saved
    loss = {}
    blocks = packed_examples(
        examples, features, label, () if shared_by else group_cols, scales, examples.count(), shared_by
    ).persist(StorageLevel.MEMORY_AND_DISK)
    for t in range(done + 1, max_iter + 1):
        sums = block_gradients(blocks, spec, {k: fold_standardization(spec, w, *own[k]) if own else w for k, w in weights.items()})
        loss = {gk: total / n for gk, (n, total, _) in sums.items()}
        if tol is not None and done and max(loss.values()) <= tol:
            break
        for gk, (n, _, grad) in sums.items():
            if own:
                grad = unfolded_gradient(spec, grad, *own[gk])
            weights[gk], m[gk], v[gk] = updated(optimizer, step, t, weights[gk], m[gk], v[gk], grad / n)
        done = t
        if t % save_every == 0 or t == max_iter:
            save_state(spark, state_dir, t, weights, m, v)
    blocks.unpersist()
    examples.unpersist()
    if standardize:
        weights = {k: fold_standardization(spec, w, *norm[k]) for k, w in weights.items()}
    return FitResult(spec, weights, done, loss)


def fit_rows(
    spec: NetSpec,
    x: np.ndarray,
    y: np.ndarray,
    optimizer: str = "adam",
    init: str = "glorot",
    step: float = 0.1,
    max_iter: int = 200,
    seed: int = 42,
    tol: float | None = None,
) -> np.ndarray:
    """Weights of one network trained on rows that one task holds, by the steps of :func:`fit_mlp`."""
    mean, std = x.mean(axis=0), x.std(axis=0)
    std = np.where(std > 0, std, 1.0)
    scaled = (x - mean) / std
    w = start_at_mean(spec, initial_weights(spec, init, seed), y.mean())
    m = v = np.zeros(spec.n_weights)
    for t in range(1, max_iter + 1):
        loss, gradient = loss_and_gradient(spec, w, scaled, y)
        if tol is not None and t > 1 and loss / len(y) <= tol:
            break
        w, m, v = updated(optimizer, step, t, w, m, v, gradient / len(y))
    return fold_standardization(spec, w, mean, std)


def fit_each_group(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group_cols: Sequence[str],
    hidden: Sequence[int] = (3, 3),
    activation: str = "logistic",
    **settings,
) -> DataFrame:
    """One network per group, all trained in a single Spark job; ``settings`` are those of :func:`fit_rows`.

    Each group is trained whole inside one task, so a group must fit into the
    memory of one: right for series that are bounded by the calendar (a plaza
    and direction has 72 windows a day), wrong for groups that grow with the
    data, which :func:`fit_mlp` trains across tasks.  Returns the group columns
    and the weights in the stored layout.  Groups do not affect each other, and
    the order of their rows does not matter.
    """
    spec = NetSpec.of(len(features), hidden, activation)
    groups, inputs = list(group_cols), [f"_x{i}" for i in range(len(features))]

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([*inputs, "_y"])
        weights = fit_rows(spec, rows[inputs].to_numpy(dtype=float), rows["_y"].to_numpy(dtype=float), **settings)
        out = pd.DataFrame(weight_rows(spec, weights), columns=["layer", "neuron", "input_index", "weight"])
        for i, name in enumerate(groups):
            out.insert(i, name, rows[name].iloc[0])
        return out

    examples = df.select(
        *groups, *(F.col(c).cast("double").alias(x) for c, x in zip(features, inputs)), F.col(label).cast("double").alias("_y")
    )
    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in groups]
    return examples.groupBy(*groups).applyInPandas(train, ", ".join([*kinds, WEIGHT_COLUMNS]))


@dataclass
class Descent:
    """A descent with its first and last weights, and ``errors``: mean half squared errors of both parts after each epoch."""

    spec: NetSpec
    start: np.ndarray
    weights: np.ndarray
    errors: list[tuple[int, float, float | None]]


def descend_until(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    part: str,
    hidden: Sequence[int] = (3, 3),
    activation: str = "logistic",
    step: float = 0.1,
    tol: float = 0.1,
    max_epochs: int = 2000,
    seed: int = 42,
) -> Descent:
    """Full-batch gradient descent until the error over all rows with ``part`` "train" is at most ``tol``.

    Starting weights are uniform in [0, 1).  Rows with ``part`` "valid" are
    measured in the same pass and never change the weights, so an epoch is one
    Spark job that gives its errors and the next gradient.  At least one epoch
    runs, and ``max_epochs`` at most.
    """
    spec = NetSpec.of(len(features), hidden, activation)
    examples = prepare_examples(df.where(F.col(part).isin("train", "valid")), features, label, [part])
    train, valid = group_key(("train",)), group_key(("valid",))
    blocks = packed_examples(examples, features, label, [part], rows=examples.count()).persist(StorageLevel.MEMORY_AND_DISK)
    measure = lambda w: block_gradients(blocks, spec, {train: w, valid: w})
    start = weights = initial_weights(spec, "uniform", seed)
    sums = measure(weights)
    if train not in sums:
        raise ValueError("there are no rows to train on")
    errors: list[tuple[int, float, float | None]] = []
    while len(errors) < max_epochs and (not errors or errors[-1][1] > tol):
        n, _, gradient = sums[train]
        weights = weights - step * gradient / n
        sums = measure(weights)
        mean = {key: total / n for key, (n, total, _) in sums.items()}
        errors.append((len(errors) + 1, mean[train], mean.get(valid)))
    blocks.unpersist()
    examples.unpersist()
    return Descent(spec, start, weights, errors)


def fold_standardization(spec: NetSpec, flat: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Weights on raw inputs equal to ``flat`` applied to (x - mean) / std."""
    out = np.asarray(flat, dtype=float).copy()
    rows, cols = spec.sizes[1], spec.sizes[0] + 1
    w = out[: rows * cols].reshape(rows, cols)
    scaled = w[:, 1:] / std
    w[:, 0] = w[:, 0] - scaled @ mean
    w[:, 1:] = scaled
    out[: rows * cols] = w.ravel()
    return out


def unfolded_gradient(spec: NetSpec, flat: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """The gradient by weights that act on (x - mean) / std, from the one by the weights of :func:`fold_standardization`."""
    out = np.asarray(flat, dtype=float).copy()
    rows, cols = spec.sizes[1], spec.sizes[0] + 1
    g = out[: rows * cols].reshape(rows, cols)
    g[:, 1:] = (g[:, 1:] - g[:, :1] * mean) / std
    return out


def sgd_epochs(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    hidden: Sequence[int] = (3, 3),
    activation: str = "logistic",
    step: float = 0.1,
    tol: float = 0.1,
    max_epochs: int = 2000,
    seed: int = 42,
) -> tuple[NetSpec, np.ndarray, int, float]:
    """Per-row stochastic updates with uniform [0, 1) starting weights, epoch by epoch.

    Within an epoch every task runs per-row updates over its own rows from the
    current weights; the Spark driver then averages the task weights by row
    count (iterative parameter mixing).  Training stops after the first epoch
    whose mean running half squared error is at most ``tol``, or after
    ``max_epochs``.  Returns the spec, weights, epochs run and last epoch error.
    """
    spec = NetSpec.of(len(features), hidden, activation)
    weights = initial_weights(spec, "uniform", seed)
    examples = prepare_examples(df, features, label)
    feats = list(features)
    epoch, err = 0, float("inf")
    sc = df.sparkSession.sparkContext
    while epoch < max_epochs:
        epoch += 1
        w_b = sc.broadcast(weights)

        def task(batches, w_b=w_b):
            w = w_b.value.copy()
            n, total = 0, 0.0
            for pdf in batches:
                x_all = pdf[feats].to_numpy(dtype=float)
                y_all = pdf[label].to_numpy(dtype=float)
                for i in range(len(pdf)):
                    loss, grad = loss_and_gradient(spec, w, x_all[i : i + 1], y_all[i : i + 1])
                    total += loss
                    w = w - step * grad
                    n += 1
            if n:
                yield pd.DataFrame({"idx": list(range(-2, spec.n_weights)), "value": [float(n), total, *(w * n)]})

        sums = (
            examples.mapInPandas(task, "idx int, value double").groupBy("idx").agg(F.sum("value").alias("value")).collect()
        )
        w_b.unpersist()
        vals = {r.idx: r.value for r in sums}
        n = vals.get(-2, 0.0)
        if not n:
            break
        weights = np.array([vals[i] / n for i in range(spec.n_weights)])
        err = vals[-1] / n
        if err <= tol:
            break
    examples.unpersist()
    return spec, weights, epoch, err


def weight_rows(spec: NetSpec, flat: np.ndarray) -> list[tuple[int, int, int, float]]:
    return [(l, j, k, float(w)) for (l, j, k), w in zip(spec.index(), flat)]


def weights_frame(spark: SparkSession, spec: NetSpec, flat: np.ndarray) -> DataFrame:
    """The weights in the stored layout: layer, neuron, input_index, weight."""
    return spark.createDataFrame(weight_rows(spec, flat), WEIGHT_COLUMNS)


def predict_columns(df: DataFrame, spec: NetSpec, flat: np.ndarray, features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Append the network output as ``out``: one projection per layer, weights as literals."""
    mats = spec.matrices(flat)
    keep = [c for c in df.columns]
    cur = df.select(*keep, *[F.col(f).cast("double").alias(f"_a0_{i}") for i, f in enumerate(features)])
    for li, w in enumerate(mats):
        last = li == len(mats) - 1
        act = "logistic" if last else spec.activation
        prev = [F.col(f"_a{li}_{k}") for k in range(w.shape[1] - 1)]
        new = []
        for j in range(w.shape[0]):
            z = F.lit(float(w[j, 0]))
            for k, a in enumerate(prev):
                z = z + F.lit(float(w[j, k + 1])) * a
            new.append((logistic(z) if act == "logistic" else activation_column(act, z)).alias(f"_a{li + 1}_{j}"))
        cur = cur.select(*keep, *new)
    return cur.select(*keep, F.col(f"_a{len(mats)}_0").alias(out))

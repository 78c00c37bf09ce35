import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollcast.operators.mlp import (
    NetSpec,
    descend_until,
    fit_each_group,
    fit_mlp,
    fold_standardization,
    forward_numpy,
    initial_weights,
    packed_examples,
    sgd_epochs,
)

FEATURES = [f"x{i}" for i in range(10)]


def learnable(spark, n=12960):
    """A learnable series built for the test: six daily-cycle series with seven noise columns."""
    rows = []
    rng = np.random.default_rng(7)
    for i in range(n):
        gate = i // 4320 + 1
        direction = (i // 2160) % 2
        vol = round(40 + 10 * gate + 5 * direction + 30 * math.sin(2 * math.pi * (i % 72) / 72)) + (i * i) % 11 - 5
        rows.append((gate, direction, i % 2160, float(vol)))
    pdf_rows = []
    series = {}
    for gate, direction, t, vol in rows:
        series.setdefault((gate, direction), []).append((t, vol))
    lo, hi = 15.0, 109.0
    for (gate, direction), pts in series.items():
        pts.sort()
        for k in range(72, len(pts)):
            scale = lambda v: (v - lo) / (hi - lo)
            noise = rng.uniform(size=7).tolist()
            pdf_rows.append((gate, direction, float(gate), *noise, scale(pts[k - 1][1]), scale(pts[k - 72][1]), scale(pts[k][1])))
    cols = ["tollgate_id", "direction", *FEATURES, "volume"]
    return spark.createDataFrame(pdf_rows, cols)


def half_mse(spec, w, pdf):
    out = forward_numpy(spec, w, pdf[FEATURES].to_numpy(float))[-1][:, 0]
    return float(((out - pdf["volume"].to_numpy(float)) ** 2).mean() / 2)


def test_network_learns_the_series_held_out(spark):
    df = learnable(spark).withColumn("_r", F.rand(5)).cache()
    train, held = df.filter("_r < 0.8").drop("_r"), df.filter("_r >= 0.8").drop("_r")
    fit = fit_mlp(train, FEATURES, "volume", hidden=(3, 3), step=0.03, max_iter=50, seed=42)
    pdf = held.toPandas()
    err = half_mse(fit.spec, fit.weights["[]"], pdf)
    mean_err = float(((pdf.volume - train.toPandas().volume.mean()) ** 2).mean() / 2)
    assert err < 0.01 < mean_err


def test_same_seed_same_weights_and_groups_are_independent(spark):
    df = learnable(spark, 4320 * 2).cache()
    both = fit_mlp(df, FEATURES, "volume", max_iter=5, group_cols=["tollgate_id"])
    one = fit_mlp(df.filter(F.col("tollgate_id") == 1), FEATURES, "volume", max_iter=5, group_cols=["tollgate_id"])
    again = fit_mlp(df.repartition(3), FEATURES, "volume", max_iter=5, group_cols=["tollgate_id"])
    assert np.allclose(both.weights["[1]"], one.weights["[1]"], rtol=1e-9, atol=1e-12)
    assert np.allclose(both.weights["[2]"], again.weights["[2]"], rtol=1e-9, atol=1e-12)


def test_standardisation_fold_is_exact():
    rng = np.random.default_rng(3)
    spec = NetSpec.of(4, (3, 2))
    w = initial_weights(spec, "glorot", 1)
    x = rng.normal(size=(20, 4)) * 5 + 2
    mu, sd = x.mean(0), x.std(0)
    folded = fold_standardization(spec, w, mu, sd)
    assert np.allclose(forward_numpy(spec, w, (x - mu) / sd)[-1], forward_numpy(spec, folded, x)[-1])


def test_per_row_epochs_stop_by_rule(spark):
    df = learnable(spark, 4320).cache()
    spec, w, epochs, err = sgd_epochs(df, FEATURES, "volume", max_epochs=3)
    assert epochs == 3 or err <= 0.1
    assert np.all(np.isfinite(w)) and len(w) == spec.n_weights


def test_training_resumes_from_saved_state(spark, scratch):
    df = learnable(spark, 4320).cache()
    full = fit_mlp(df, FEATURES, "volume", max_iter=6, state_dir=f"{scratch}/a", save_every=1)
    fit_mlp(df, FEATURES, "volume", max_iter=3, state_dir=f"{scratch}/b", save_every=1)
    resumed = fit_mlp(df, FEATURES, "volume", max_iter=6, state_dir=f"{scratch}/b", save_every=1)
    assert np.allclose(full.weights["[]"], resumed.weights["[]"], rtol=1e-9, atol=1e-12)


def test_group_column_may_also_be_a_feature(spark):
    df = learnable(spark, 4320 * 2).cache()
    feats = ["tollgate_id", *FEATURES[1:]]
    fit = fit_mlp(df, feats, "volume", max_iter=2, group_cols=["tollgate_id", "direction"])
    assert sorted(fit.weights) == ["[1, 0]", "[1, 1]", "[2, 0]", "[2, 1]"]


def test_estimator_fits_and_transforms(spark):
    from tollcast.operators.estimator import NetworkRegressor

    df = learnable(spark, 4320).cache()
    model = NetworkRegressor(featureCols=FEATURES, maxIter=3).fit(df)
    out = model.transform(df)
    assert "prediction" in out.columns and out.count() == df.count()
    assert model.weights_table(spark).count() == NetSpec.of(10, (3, 3)).n_weights


def test_rerun_without_state_folder_resumes_the_same_run(spark):
    df = learnable(spark, 4320).cache()
    first = fit_mlp(df, FEATURES, "volume", max_iter=8, seed=3)
    again = fit_mlp(df, FEATURES, "volume", max_iter=8, seed=3)
    assert np.allclose(first.weights["[]"], again.weights["[]"])
    other = fit_mlp(df.filter(F.col("x1") < 0.5), FEATURES, "volume", max_iter=8, seed=3)
    assert not np.allclose(first.weights["[]"], other.weights["[]"])


def test_gradients_do_not_depend_on_partitions(spark):
    from tollcast.operators import mlp

    df = learnable(spark, 4320)
    spec = NetSpec.of(10, (3, 3))
    w = {"[1]": initial_weights(spec, "glorot", 1)}
    few, many = (
        mlp.batch_gradients(df.repartition(n), spec, w, FEATURES, "volume", ["tollgate_id"]) for n in (1, 7)
    )
    assert few["[1]"][0] == many["[1]"][0] == df.count()
    assert np.allclose(few["[1]"][2], many["[1]"][2], rtol=1e-9, atol=1e-12)


def test_training_without_rows_is_refused(spark):
    with pytest.raises(ValueError, match="no rows"):
        fit_mlp(learnable(spark, 100).limit(0), FEATURES, "volume", max_iter=1)


def test_training_stops_at_the_error_threshold(spark, scratch):
    df = learnable(spark, 4320).cache()
    settings = dict(features=FEATURES, label="volume", hidden=(3, 3), step=0.03, seed=42)
    fixed = [fit_mlp(df, max_iter=n, state_dir=f"{scratch}/{n}", **settings) for n in range(1, 8)]
    pdf = df.toPandas()
    errors = [half_mse(fit.spec, fit.weights["[]"], pdf) for fit in fixed]
    tol = (errors[3] + errors[4]) / 2
    assert errors == sorted(errors, reverse=True)
    stopped = fit_mlp(df, max_iter=50, tol=tol, state_dir=f"{scratch}/stopped", **settings)
    assert stopped.steps == 5 and np.allclose(stopped.weights["[]"], fixed[4].weights["[]"], rtol=1e-9)
    assert fit_mlp(df, max_iter=3, tol=tol, state_dir=f"{scratch}/few", **settings).steps == 3
    assert fit_mlp(df, max_iter=3, tol=9.0, state_dir=f"{scratch}/one", **settings).steps == 1


def test_groups_trained_in_their_own_task_equal_those_trained_across_tasks(spark):
    df = learnable(spark, 4320 * 2).cache()
    groups = ["tollgate_id", "direction"]
    apart = fit_each_group(df.repartition(5), FEATURES, "volume", groups, step=0.03, max_iter=6)
    together = fit_mlp(df, FEATURES, "volume", step=0.03, max_iter=6, group_cols=groups)
    found = {}
    for row in apart.orderBy(*groups, "layer", "neuron", "input_index").collect():
        found.setdefault(f"[{row.tollgate_id}, {row.direction}]", []).append(row.weight)
    assert set(found) == set(together.weights)
    assert all(np.allclose(found[key], w, rtol=1e-7, atol=1e-10) for key, w in together.weights.items())
    alone = fit_each_group(df.where("tollgate_id = 2 and direction = 0"), FEATURES, "volume", groups, step=0.03, max_iter=6)
    assert [r.weight for r in alone.orderBy("layer", "neuron", "input_index").collect()] == found["[2, 0]"]


def test_descent_ends_at_its_threshold_and_leaves_valid_rows_out(spark):
    df = learnable(spark, 4320).withColumn("part", F.when(F.col("x1") < 0.8, "train").otherwise("valid")).cache()
    run = lambda rows, tol, most=60: descend_until(rows, FEATURES, "volume", "part", step=0.5, tol=tol, max_epochs=most)
    first = run(df, 0.1)
    train = df.where("part = 'train'").toPandas()
    assert first.errors[-1][1] <= 0.1 and all(error > 0.1 for _, error, _ in first.errors[:-1])
    assert np.isclose(first.errors[-1][1], half_mse(first.spec, first.weights, train))
    longer = run(df.repartition(3), 0.05)
    assert len(longer.errors) >= len(first.errors)
    assert np.allclose([e[1:] for e in longer.errors[: len(first.errors)]], [e[1:] for e in first.errors])
    alone = run(df.where("part = 'train'"), 0.1)
    assert np.allclose(alone.weights, first.weights) and alone.errors[0][2] is None
    assert len(run(df, 0.0, 2).errors) == 2 and len(run(df, 9.0).errors) == 1


def test_examples_lie_in_tasks_of_a_useful_size(spark):
    df = learnable(spark, 600).repartition(200)
    blocks = packed_examples(df, FEATURES, "volume", rows=600)
    assert blocks.getNumPartitions() == 1
    assert sum(len(y) for _, _, y in blocks.collect()) == df.count()


def test_groups_that_share_rows_train_as_on_copies_of_them(spark):
    df = learnable(spark, 4320).withColumn("days", F.expr("sequence(if(x1 < 0.6, 1, 2), 3)")).cache()
    copies = df.withColumn("day", F.explode("days"))
    apart = fit_mlp(copies, FEATURES, "volume", step=0.03, max_iter=8, group_cols=["day"])
    shared = fit_mlp(df, FEATURES, "volume", step=0.03, max_iter=8, shared_by="days")
    assert set(shared.weights) == set(apart.weights) == {"[1]", "[2]", "[3]"}
    assert all(np.allclose(shared.weights[key], w, rtol=1e-7, atol=1e-10) for key, w in apart.weights.items())
    blocks = packed_examples(df, FEATURES, "volume", rows=df.count(), shared_by="days").collect()
    assert sum(len(y) for _, _, y in blocks) == df.count() and len(blocks) == 2

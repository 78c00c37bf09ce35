import numpy as np
import pytest

from tests.oracle import assert_same
from tollcast.operators.mlp import NetSpec, loss_and_gradient, forward_numpy
from tollcast.plans import models as M

CASES = [
    (M.score_features, M.SCORE_FEATURES_SQL),
    (M.score_features_deep_tanh, M.SCORE_FEATURES_DEEP_TANH_SQL),
    (M.half_mse_by_series, M.HALF_MSE_BY_SERIES_SQL),
    (M.mape_by_series, M.MAPE_BY_SERIES_SQL),
    (M.error_by_slot, M.ERROR_BY_SLOT_SQL),
    (M.forecast_volumes, M.FORECAST_VOLUMES_SQL),
    (M.model_weight_check, M.MODEL_WEIGHT_CHECK_SQL),
    (M.mean_baseline_error, M.MEAN_BASELINE_ERROR_SQL),
    (M.forecast_error_by_day, M.FORECAST_ERROR_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, data_root, job, sql):
    assert_same(job(spark, small), small, sql)
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_forward_hand_case():
    spec = NetSpec.of(10, (3, 3))
    w = np.full(spec.n_weights, 0.5)
    out = forward_numpy(spec, w, np.full((1, 10), 0.5))[-1][0, 0]
    assert abs(out - 0.859324) < 1e-6


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    for spec in (NetSpec.of(4, (3, 2)), NetSpec.of(4, (3,) * 4, "tanh")):
        w = rng.normal(size=spec.n_weights)
        x, y = rng.uniform(size=(9, 4)), rng.uniform(size=9)
        _, g = loss_and_gradient(spec, w, x, y)
        for i in range(spec.n_weights):
            e = np.zeros_like(w)
            e[i] = 1e-6
            num = (loss_and_gradient(spec, w + e, x, y)[0] - loss_and_gradient(spec, w - e, x, y)[0]) / 2e-6
            assert abs(num - g[i]) < 1e-6 * max(1.0, abs(num))


def test_spark_gradient_equals_numpy_and_ignores_partitioning(spark, small):
    from tollcast.sources.models import load_model

    model = load_model(spark, small, 1)
    rows = M.model_feature_rows(spark, small, model)
    pdf = rows.toPandas()
    _, g = loss_and_gradient(model.spec, model.weights, pdf[list(model.features)].to_numpy(float), pdf["volume"].to_numpy(float))
    got = M.mlp_gradient(spark, small).orderBy("layer", "neuron", "input_index").collect()
    want = g / len(pdf)
    assert np.allclose([r.gradient for r in got], want, rtol=1e-9, atol=1e-12)
    g2 = M.mlp_gradient(spark, small)  # a second run, other task split after checkpoint
    assert np.allclose(sorted(r.gradient for r in g2.collect()), sorted(want), rtol=1e-9, atol=1e-12)


def test_descent_lowers_loss_and_resume_matches(spark, small):
    k0 = M.gradient_descent_steps(spark, small, steps=0).orderBy("layer", "neuron", "input_index").collect()
    k3 = M.gradient_descent_steps(spark, small, steps=3).orderBy("layer", "neuron", "input_index").collect()
    assert k3[0].loss < k0[0].loss
    from tollcast.sources.models import load_model

    stored = load_model(spark, small, 1).weights
    assert np.allclose([r.weight for r in k0], stored)
    full = M.gradient_descent_steps(spark, small, steps=5).orderBy("layer", "neuron", "input_index").collect()
    resumed = M.resume_training(spark, small, steps=5, stop_after=2).orderBy("layer", "neuron", "input_index").collect()
    assert np.allclose([r.weight for r in full], [r.weight for r in resumed], rtol=1e-9, atol=1e-12)


def test_linear_fit_matches_numpy(spark, small):
    from tollcast.operators.features import FEATURES
    from tollcast.plans.features import feature_table, in_period

    coef = {r.term: r.coefficient for r in M.linear_baseline_fit(spark, small).collect()}
    pdf = feature_table(spark, small).filter(in_period("window_start", end=M.CUTOFF)).toPandas()
    x = np.hstack([np.ones((len(pdf), 1)), pdf[list(FEATURES)].to_numpy(float)])
    want, *_ = np.linalg.lstsq(x, pdf["volume"].to_numpy(float), rcond=None)
    got = np.array([coef["intercept"], *[coef[c] for c in FEATURES]])
    assert np.allclose(x @ got, x @ want, atol=1e-8)

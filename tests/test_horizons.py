import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tollcast.operators.mlp import forward_numpy
from tollcast.plans.features import volume_weather_join
from tollcast.plans.horizons import multi_step_forecast
from tollcast.plans.models import forecast_volumes, model_weight_check, train_mlp
from tollcast.plans.volumes import window_volumes
from tollcast.plans.weather import merge_delivery
from tollcast.sources.models import load_model
from tollcast.sources.tables import MEASURES, read_table, read_weather
from tollcast.streaming.revisions import LATE_WINDOW_REVISIONS_SQL, late_window_revisions


def chained_forecasts(spark, folder):
    """Forecasts two to six windows ahead, one chain and one step at a time."""
    model = load_model(spark, folder, 1)
    ranges = {r.column_name: (r.min_value, r.max_value) for r in model.ranges.collect()}

    def scaled(name, value):
        low, high = ranges[name]
        return (value - low) / (high - low)

    counts, days = {}, {}
    for r in window_volumes(spark, folder).collect():
        series, start = (r.tollgate_id, r.direction), r.window_start
        counts[series, start] = r.volume
        days.setdefault((series, start.time()), []).append(start.date())
    found = {}
    for r in volume_weather_join(spark, folder).collect():
        if any(r[m] is None or np.isnan(r[m]) for m in MEASURES):
            continue
        series, previous = (r.tollgate_id, r.direction), scaled("volume", r.volume)
        for h in range(1, 7):
            start = r.window_start + dt.timedelta(minutes=20 * h)
            earlier = [d for d in days.get((series, start.time()), []) if d < start.date()]
            if not earlier:
                break
            before = scaled("volume", counts[series, dt.datetime.combine(max(earlier), start.time())])
            inputs = {"tollgate_id": r.tollgate_id, "prev_volume": previous, "prev_day_volume": before}
            inputs |= {m: scaled(m, r[m]) for m in MEASURES}
            x = np.array([[inputs[name] for name in model.features]], dtype=float)
            previous = forward_numpy(model.spec, model.weights, x)[-1][0, 0]
            if h > 1:
                found.setdefault((*series, r.window_start, h, start, counts.get((series, start))), []).append(previous)
    low, high = model.volume_range
    return {key: np.mean(steps) * (high - low) + low for key, steps in found.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_steps_match_single_chains(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = {tuple(r)[:5] + (r.volume,): r.forecast for r in multi_step_forecast(spark, folder).collect()}
    want = chained_forecasts(spark, folder)
    assert want and got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], list(want.values()), rtol=1e-9)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_late_revisions_match_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_same(late_window_revisions(spark, folder), folder, LATE_WINDOW_REVISIONS_SQL)


def test_no_window_is_revised_within_a_long_lateness(spark, small):
    assert late_window_revisions(spark, small, lateness_hours=24 * 365 * 100).count() == 0


def test_trained_network_is_stored_and_forecasts(spark, small, scratch):
    returned = train_mlp(spark, small, steps=2, output_dir=scratch)
    tables = f"{scratch}/models"
    checks = {r.model_id: r.ok for r in model_weight_check(spark, tables).collect()}
    before = {r.model_id for r in read_table(spark, small, "net_models").collect()}
    new = max(before) + 1
    assert set(checks) == before | {new} and checks[new]
    for table in ("net_models", "net_weights", "net_scaling"):
        kept = read_table(spark, tables, table).where(F.col("model_id") != new)
        assert sorted(map(str, kept.collect())) == sorted(map(str, read_table(spark, small, table).collect()))
    stored = load_model(spark, tables, new)
    weights = [r.weight for r in returned.orderBy("layer", "neuron", "input_index").collect()]
    assert np.array_equal(stored.weights, weights)
    forecasts = forecast_volumes(spark, small, new, models_dir=tables)
    assert forecasts.count() == forecast_volumes(spark, small).count()
    assert forecasts.where("forecast is null").count() == 0


def test_reading_table_ignores_order_and_repeats(spark, small, scratch):
    weather = read_weather(spark, small)
    parts = [weather.where(F.dayofmonth("issued_at") % 3 == k) for k in range(3)]
    for part in (parts[2], parts[0], parts[2], parts[1]):
        table = merge_delivery(part, f"{scratch}/in-parts")
    whole = merge_delivery(weather, f"{scratch}/at-once")
    assert sorted(map(str, table.collect())) == sorted(map(str, whole.collect()))


def test_stopped_merge_leaves_the_table_as_it_was(spark, small, scratch):
    weather = read_weather(spark, small)
    first, rest = weather.where("obs_hour < 12"), weather.where("obs_hour >= 12")
    merge_delivery(first, scratch)
    # The next version was written in part and never marked as complete.
    merge_delivery(rest.limit(1), f"{scratch}/other").write.parquet(f"{scratch}/readings/version=1")
    table = merge_delivery(rest, scratch)
    assert table.count() == weather.select("obs_date", "obs_hour").distinct().count()

"""Replayed forecasts against a row-by-row replay, and the coverage of forecast ranges."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollcast.operators.mlp import forward_numpy
from tollcast.plans import live
from tollcast.sources.models import load_model
from tollcast.sources.tables import MEASURES, read_passes, read_weather

STEP, DAY = datetime.timedelta(minutes=20), datetime.timedelta(days=1)


def _replay(passes, weather, model):
    """Each window forecast from only what was received or issued before it began."""
    floor = lambda t: t.replace(minute=t.minute // 20 * 20, second=0, microsecond=0)
    series = {}
    for p in passes:
        if p.pass_time and p.tollgate_id and p.tollgate_id >= 1 and p.direction in (0, 1):
            series.setdefault((p.tollgate_id, p.direction), {}).setdefault(floor(p.pass_time), []).append(p.received_at)
    good = [w for w in weather if all(w[m] is not None and not math.isnan(w[m]) for m in MEASURES) and w.wind_direction != 999017]
    ranges = {r.column_name: (r.min_value, r.max_value) for r in model.ranges.collect()}
    scaled = lambda name, x: (x - ranges[name][0]) / (ranges[name][1] - ranges[name][0])
    found = {}
    for key, windows in series.items():
        for start, received in windows.items():
            known = {v: n for v, times in windows.items() if v < start and (n := sum(t < start for t in times))}
            same_time = [v for v in known if v.time() == start.time() and v.date() < start.date()]
            issued = [w for w in good if w.issued_at < start]
            if not (known and same_time and issued):
                continue
            order = lambda w: (w.obs_date, w.obs_hour, w.issued_at)
            last = max(map(order, issued))
            before = {"prev_volume": known[max(known)], "prev_day_volume": known[max(same_time)]}
            rows = [
                [key[0] if f == "tollgate_id" else scaled("volume", before[f]) if f in before else scaled(f, w[f]) for f in model.features]
                for w in issued
                if order(w) == last
            ]
            low, high = ranges["volume"]
            predicted = forward_numpy(model.spec, model.weights, np.array(rows, dtype=float))[-1][:, 0]
            found[*key, start] = (len(received), float((predicted * (high - low) + low).mean()))
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_replay_uses_only_what_was_there_in_time(spark, data_root, tables):
    folder, model = f"{data_root}/{tables}", load_model(spark, f"{data_root}/{tables}", 1)
    passes = read_passes(spark, folder).where("pass_time < timestamp_ntz'2024-03-10' and tollgate_id % 2 = 1").cache()
    weather = read_weather(spark, folder)
    rows = live.live_forecasts(live.live_inputs(passes, weather), model).collect()
    expected = _replay(passes.collect(), weather.collect(), model)
    assert len(rows) == len(expected) > 100
    for r in rows:
        volume, forecast = expected[r.tollgate_id, r.direction, r.window_start]
        assert r.volume == volume and math.isclose(r.forecast, forecast, rel_tol=1e-9)


def test_replay_is_written_with_both_errors(spark, small, scratch):
    found = live.live_forecast_replay(spark, small, output_dir=scratch)
    assert found.groupBy("tollgate_id", "direction", "window_start").count().where("count > 1").count() == 0
    report = spark.read.parquet(f"{scratch}/report").first()
    assert 0 < report.full_rmse < 1.5 * report.live_rmse and report.windows > 1000


def test_ranges_hold_nine_volumes_of_ten(spark, medium):
    found = live.forecast_ranges(spark, medium).toPandas()
    assert ((0 <= found.lower) & (found.lower <= found.forecast) & (found.forecast <= found.upper)).all()
    held = (found.lower <= found.volume) & (found.volume <= found.upper)
    assert 0.85 <= held.mean() <= 0.95
    assert held[found.forecast >= found.forecast.quantile(0.9)].mean() >= 0.8
    before = read_passes(spark, medium).where("pass_time < timestamp_ntz'2024-03-25'")
    from tollcast.plans.volumes import volumes_from_passes

    low, high = volumes_from_passes(before).agg(F.percentile("volume", [0.05, 0.95])).first()[0]
    assert (found.upper - found.lower).mean() < high - low

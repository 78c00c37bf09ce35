"""The growing model store, and weekly retraining on top of it."""

import datetime

import numpy as np
import pytest

from tollcast.operators.mlp import NetSpec, initial_weights
from tollcast.plans.models import forecast_volumes, model_weight_check
from tollcast.plans.promotion import weekly_model_promotion
from tollcast.sources import models as stored
from tollcast.sources.tables import read_table

SPEC = NetSpec.of(2, (3,))


def add(spark, store, seed):
    ranges = spark.createDataFrame([("volume", 0.0, float(seed))], "column_name string, min_value double, max_value double")
    return stored.store_model(spark, store, f"net {seed}", SPEC, initial_weights(SPEC, seed=seed), ("a", "b"), "volume", ranges)


def test_the_store_grows_and_keeps_every_model(spark, small, scratch):
    stored.copy_models(spark, small, scratch)
    given = {r.model_id for r in read_table(spark, small, "net_models").collect()}
    ids = [add(spark, scratch, seed) for seed in (5, 6)]
    stored.copy_models(spark, small, scratch)
    assert ids == [max(given) + 1, max(given) + 2]
    assert {r.model_id for r in read_table(spark, scratch, "net_models").collect()} == given | set(ids)
    for model_id, seed in zip(ids, (5, 6)):
        model = stored.load_model(spark, scratch, model_id)
        assert np.array_equal(model.weights, initial_weights(SPEC, seed=seed)) and model.volume_range == (0.0, seed)
    for model_id in given:
        assert np.array_equal(stored.load_model(spark, scratch, model_id).weights, stored.load_model(spark, small, model_id).weights)


@pytest.mark.parametrize("stops_at", ["net_scaling", "net_models"])
def test_a_write_that_stops_leaves_the_earlier_models_valid(spark, scratch, monkeypatch, stops_at):
    first = add(spark, scratch, 1)
    append = stored._append

    def stopping(rows, store, table):
        if table == stops_at:
            raise OSError("stopped")
        append(rows, store, table)

    monkeypatch.setattr(stored, "_append", stopping)
    with pytest.raises(OSError):
        add(spark, scratch, 2)
    monkeypatch.undo()
    assert [r.model_id for r in read_table(spark, scratch, "net_models").collect()] == [first]
    third = add(spark, scratch, 3)
    assert np.array_equal(stored.load_model(spark, scratch, first).weights, initial_weights(SPEC, seed=1))
    assert np.array_equal(stored.load_model(spark, scratch, third).weights, initial_weights(SPEC, seed=3))


def test_a_stopped_copy_is_completed(spark, small, scratch, monkeypatch):
    append = stored._append
    monkeypatch.setattr(stored, "_append", lambda rows, store, table: table == "net_models" or append(rows, store, table))
    stored.copy_models(spark, small, scratch)
    monkeypatch.undo()
    stored.copy_models(spark, small, scratch)
    for table in ("net_models", "net_weights", "net_scaling"):
        copied, given = (sorted(map(str, read_table(spark, folder, table).collect())) for folder in (scratch, small))
        assert copied == given


def test_the_model_in_force_is_that_of_the_latest_decision(spark, scratch):
    day = lambda n: datetime.date(2024, 3, n)
    assert stored.model_in_force(spark, scratch) is None
    stored.put_in_force(spark, scratch, [(day(18), 4), (day(11), 3)])
    stored.put_in_force(spark, scratch, [(day(18), 5)])
    assert [stored.model_in_force(spark, scratch, d) for d in (day(10), day(12), day(18), None)] == [None, 3, 5, 5]


def test_weekly_networks_are_stored_compared_and_put_in_force(spark, small, scratch):
    report = weekly_model_promotion(spark, small, steps=30, output_dir=scratch).collect()
    pairs = {(r.decided_on.isoformat()[5:], r.trained_on.isoformat()[5:]) for r in report}
    assert pairs == {("03-18", "03-11"), ("03-25", "03-11"), ("03-25", "03-18"), ("04-01", "03-11"), ("04-01", "03-18"), ("04-01", "03-25")}
    store = f"{scratch}/models"
    assert all(r.ok for r in model_weight_check(spark, store).collect())
    for decided_on in {r.decided_on for r in report}:
        rivals = [r for r in report if r.decided_on == decided_on]
        best = min(rivals, key=lambda r: r.rmse)
        assert [r.in_force for r in rivals].count(True) == 1 and best.in_force
        assert stored.model_in_force(spark, store, decided_on) == best.model_id
    last = next(r for r in report if r.in_force and r.decided_on == datetime.date(2024, 4, 1))
    week = forecast_volumes(spark, small, last.model_id, models_dir=store).where("window_start >= timestamp_ntz'2024-03-25'").toPandas()
    assert last.windows == len(week)
    assert np.isclose(last.rmse, ((week.volume - week.forecast) ** 2).mean() ** 0.5)

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tollcast.plans.volumes import window_volumes
from tollcast.streaming import jobs as J
from tollcast.streaming.upsert import apply_batches, merge_daily_batches, volume_table
from tollcast.streaming.windows import dropped_late_rows, final_volumes, run_window_stream


@pytest.mark.parametrize(
    "job,sql",
    [
        (J.stream_window_volumes, J.STREAM_WINDOW_VOLUMES_SQL),
        (J.stream_distinct_window_volumes, J.STREAM_DISTINCT_WINDOW_VOLUMES_SQL),
        (J.upsert_window_volumes, J.UPSERT_WINDOW_VOLUMES_SQL),
    ],
    ids=["stream", "distinct", "upsert"],
)
def test_matches_sql(spark, small, data_root, job, sql):
    assert_same(job(spark, small), small, sql)
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def _arrivals(spark, small, folder, pieces=4):
    """Split the stored records into arrival files in received_at order, one write per file."""
    passes = spark.read.parquet(f"{small}/toll_passes.parquet")
    stamps = sorted(r.received_at for r in passes.select("received_at").collect())
    cuts = [stamps[len(stamps) * i // pieces] for i in range(1, pieces)]
    edges = [None, *cuts, None]
    for i in range(pieces):
        part = passes
        if edges[i] is not None:
            part = part.filter(F.col("received_at") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.filter(F.col("received_at") < F.lit(edges[i + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        done = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")]
        os.rename(f"{folder}/tmp{i}/{done[0]}", f"{folder}/in/part-{i:03d}.parquet")


def test_many_batches_and_restart_equal_one_batch(spark, small, scratch):
    os.makedirs(f"{scratch}/in")
    _arrivals(spark, small, scratch)
    whole = sorted(map(tuple, J.stream_window_volumes(spark, small).collect()))
    root = f"{scratch}/run"
    # First run stops after two arrival files; the second run resumes from the checkpoint.
    names = sorted(os.listdir(f"{scratch}/in"))
    hold = f"{scratch}/hold"
    os.makedirs(hold)
    for n in names[2:]:
        os.rename(f"{scratch}/in/{n}", f"{hold}/{n}")
    run_window_stream(spark, f"{scratch}/in", root, 7200, max_files_per_trigger=1, finish=False)
    for n in names[2:]:
        os.rename(f"{hold}/{n}", f"{scratch}/in/{n}")
    paths = run_window_stream(spark, f"{scratch}/in", root, 7200, max_files_per_trigger=1)
    got = final_volumes(spark, paths)
    assert got.groupBy("tollgate_id", "direction", "window_start").count().filter("count > 1").count() == 0
    assert sorted(map(tuple, got.collect())) == whole
    assert dropped_late_rows(spark, paths).agg(F.sum("late_rows")).first()[0] > 0


def test_large_lateness_equals_batch_counts(spark, small):
    got = J.stream_window_volumes(spark, small, lateness_hours=24 * 365 * 100)
    want = window_volumes(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_upsert_is_idempotent(spark, small, scratch):
    passes = spark.read.parquet(f"{small}/toll_passes.parquet")
    first = sorted(map(tuple, merge_daily_batches(spark, passes, scratch).collect()))
    days = passes.groupBy(F.to_date("received_at").alias("batch_date")).agg(F.count("*"), F.lit(0).cast("long")).orderBy("batch_date")
    apply_batches(spark, scratch, passes, days.limit(1))
    again = sorted(map(tuple, volume_table(spark, scratch).collect()))
    assert first == again


def test_streaming_forecast_equals_batch_forecast_of_streamed_volumes(spark, small, scratch):
    from tollcast.operators.mlp import predict_columns
    from tollcast.plans.features import features_from
    from tollcast.plans.models import forecasts_from
    from tollcast.sources.models import load_model
    from tollcast.sources.tables import read_weather

    got = J.streaming_forecast(spark, small, output_dir=scratch, max_files_per_trigger=1)
    assert got.groupBy("tollgate_id", "direction", "window_start").count().filter("count > 1").count() == 0
    model = load_model(spark, small, 1)
    vols = J.stream_window_volumes(spark, small)
    rows = features_from(vols, read_weather(spark, small), ranges=model.ranges, keep=("window_end", "observed_volume"))
    want = forecasts_from(predict_columns(rows, model.spec, model.weights, model.features), model.volume_range)
    key = lambda r: (r.tollgate_id, r.direction, r.window_start)
    g = {key(r): (r.volume, round(r.forecast, 9)) for r in got.collect()}
    w = {key(r): (r.volume, round(r.forecast, 9)) for r in want.collect()}
    assert g == w


def test_unsorted_files_one_per_batch_repeat_no_window(spark, small, scratch):
    os.makedirs(f"{scratch}/in")
    _arrivals(spark, small, scratch)
    names = sorted(os.listdir(f"{scratch}/in"))
    for place, name in enumerate([names[2], names[0], names[3], names[1]]):
        os.utime(f"{scratch}/in/{name}", (1_700_000_000 + place,) * 2)
    paths = run_window_stream(spark, f"{scratch}/in", f"{scratch}/run", 7200, max_files_per_trigger=1)
    got = sorted(map(tuple, final_volumes(spark, paths).collect()))
    assert got == sorted(map(tuple, J.stream_window_volumes(spark, small).collect()))
    assert spark.read.parquet(f"{scratch}/run/revised").count() > 0


def test_later_records_of_an_applied_date_are_merged(spark, small, scratch):
    passes = spark.read.parquet(f"{small}/toll_passes.parquet")
    merge_daily_batches(spark, passes.where("pass_id % 3 > 0"), scratch)
    table = merge_daily_batches(spark, passes, scratch)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, J.upsert_window_volumes(spark, small).collect()))
    before = spark.read.parquet(f"{scratch}/applied").count()
    merge_daily_batches(spark, passes, scratch)
    assert spark.read.parquet(f"{scratch}/applied").count() == before

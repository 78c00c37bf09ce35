"""Jobs that keep state: tables of several files, replaced tables, late files and interrupted runs."""

import os

import pytest
from pyspark.sql import functions as F

from tollcast import session
from tollcast.sources import landing
from tollcast.sources.writers import write_csv
from tollcast.streaming import jobs, upsert, windows

KEY = ("tollgate_id", "direction", "window_start")


def rows(df):
    return sorted(map(tuple, df.collect()))


def _table(spark, small, folder, parts, condition="true"):
    """The pass records as a folder of part files, beside the other tables the jobs read."""
    os.makedirs(folder, exist_ok=True)
    passes = spark.read.parquet(f"{small}/toll_passes.parquet").where(condition)
    passes.repartitionByRange(parts, "received_at").write.mode("overwrite").parquet(f"{folder}/toll_passes.parquet")
    for name in ("weather_obs", "net_models", "net_weights", "net_scaling"):
        if not os.path.lexists(f"{folder}/{name}.parquet"):
            os.symlink(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.stream_window_volumes, jobs.stream_distinct_window_volumes, jobs.streaming_forecast])
def test_several_part_files_equal_one_file(spark, small, scratch, job):
    many = _table(spark, small, f"{scratch}/tables", 3)
    assert rows(job(spark, many)) == rows(job(spark, small)) != []


def test_a_replaced_table_is_counted_afresh(spark, small, scratch):
    folder = _table(spark, small, f"{scratch}/tables", 2, "tollgate_id = 1")
    part = rows(jobs.stream_window_volumes(spark, folder))
    merged = rows(jobs.upsert_window_volumes(spark, folder))
    _table(spark, small, folder, 2)
    assert rows(jobs.stream_window_volumes(spark, folder)) == rows(jobs.stream_window_volumes(spark, small)) != part
    assert rows(jobs.upsert_window_volumes(spark, folder)) == rows(jobs.upsert_window_volumes(spark, small)) != merged


def test_files_after_a_finished_run_repeat_no_window(spark, small, scratch):
    folder = _table(spark, small, f"{scratch}/tables", 1, "received_at < timestamp_ntz'2024-03-15 08:30:00'")
    jobs.streaming_forecast(spark, folder, output_dir=f"{scratch}/out").count()
    passes = spark.read.parquet(f"{small}/toll_passes.parquet")
    later = passes.where("received_at >= timestamp_ntz'2024-03-15 08:30:00'").coalesce(1)
    later.write.mode("append").parquet(f"{folder}/toll_passes.parquet")
    forecasts = jobs.streaming_forecast(spark, folder, output_dir=f"{scratch}/out")
    volumes = windows.final_volumes(spark, windows.StreamPaths(f"{scratch}/out/volumes"))
    for found in (forecasts, volumes):
        assert found.groupBy(*KEY).count().where("count > 1").count() == 0
    assert rows(volumes) == rows(jobs.stream_window_volumes(spark, small))


def test_a_merge_stopped_between_its_writes_is_redone(spark, small, scratch, monkeypatch):
    passes = spark.read.parquet(f"{small}/toll_passes.parquet")
    whole = rows(upsert.merge_daily_batches(spark, passes, f"{scratch}/whole"))
    replace = upsert._replace
    upsert.merge_daily_batches(spark, passes.where("received_at < timestamp_ntz'2024-03-15 08:30:00'"), f"{scratch}/stopped")

    for table in ("deltas", "volumes"):

        def stops(new, partition, path, table=table):
            if path.endswith(table):
                raise RuntimeError("stopped")
            replace(new, partition, path)

        monkeypatch.setattr(upsert, "_replace", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert.merge_daily_batches(spark, passes, f"{scratch}/stopped")
    monkeypatch.undo()
    assert rows(upsert.merge_daily_batches(spark, passes, f"{scratch}/stopped")) == whole


def test_progress_lies_outside_the_folder_of_one_session(spark):
    above, _, own = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")
    assert own and above.removeprefix("file:") == session.checkpoint_dir(spark).removeprefix("file:")


def test_only_a_missing_path_counts_as_empty(spark, scratch):
    assert session.read_if_written(spark, f"{scratch}/none", "a int").count() == 0
    with open(f"{scratch}/broken.parquet", "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception):
        session.read_if_written(spark, f"{scratch}/broken.parquet", "a int").count()


def test_numbers_of_any_size_are_written_without_exponent(spark, scratch):
    values = [0.0005, 1.25e-7, 0.5, -3e-5, 12345678.9, 1.2345678901234567e-14, 5e13, -1.2345678901234567e16, 1e300, 5e-324]
    write_csv(spark.createDataFrame([(v,) for v in values], "x double").coalesce(1), f"{scratch}/csv", header=False)
    lines = [r.value for r in spark.read.text(f"{scratch}/csv").collect()]
    assert lines[0] == "0.0005" and "E" not in "".join(lines)
    assert [float(line) for line in lines] == values


def test_later_fields_of_a_pass_line_are_ignored(spark):
    # Made-up lines with control characters in a field that is not read.
    lines = ["2024-04-01 00:00:01,1,0,2,x\ry", "2024-04-01 00:00:01,1,0,2\u0085z", "2024-04-01 00:00:01,1,0"]
    found = spark.createDataFrame([(x,) for x in lines], "line string")
    assert found.where(F.col("line").rlike(landing.PASS_LINE)).count() == len(lines)

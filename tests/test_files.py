import glob

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tollcast.plans import files as L
from tollcast.sources import landing

CASES = [
    (L.ingest_pass_files, L.INGEST_PASS_FILES_SQL),
    (L.ingest_volume_files, L.INGEST_VOLUME_FILES_SQL),
    (L.ingest_weather_files, L.INGEST_WEATHER_FILES_SQL),
    (L.read_feature_files, L.READ_FEATURE_FILES_SQL),
    (L.landing_validation_report, L.LANDING_VALIDATION_REPORT_SQL),
    (L.pass_files_volume_job, L.PASS_FILES_VOLUME_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, data_root, job, sql):
    assert_same(job(spark, small), small, sql)
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, landing.LINE_SCHEMA)


def test_both_label_layouts_give_the_same_row(spark):
    # Delivered lines made up for the test, including malformed ones.
    rows = [
        ("volumes/a.csv", 1, "1,2024-01-01 08:20:00||2024-01-01 08:40:00,0,13"),
        ("volumes/b.csv", 1, '"1","[2024-01-01 08:20:00||2024-01-01 08:40:00)","0","13"'),
        ("volumes/b.csv", 2, '"1","[2024-01-01 08:21:00||2024-01-01 08:41:00)","0","13"'),
        ("volumes/b.csv", 3, '"1","[2024-01-01 08:20:00||2024-01-01 08:40:00)","0","12.0"'),
        ("volumes/b.csv", 4, '"tollgate_id","time_window","direction","volume"'),
    ]
    v = landing.valid_volumes(_lines(spark, rows)).collect()
    assert len(v) == 2
    assert {(r.tollgate_id, r.direction, r.window_hour, r.window_minute, r.volume) for r in v} == {(1, 0, 8, 20, 13)}
    q = landing.quarantine(landing.parsed(_lines(spark, rows), "volumes")).collect()
    assert sorted(r.reason for r in q) == ["bad_volume", "bad_window"]


def test_pass_lines_rules(spark):
    # Delivered lines made up for the test: a byte-order mark, an impossible date, a full-width digit.
    rows = [
        ("passes/g/d.csv", 1, '﻿"time","tollgate_id","direction"'),
        ("passes/g/d.csv", 2, '"2024-04-01 00:39:36","1","1","x"\r'),
        ("passes/g/d.csv", 3, "2024-04-01 00:39:36,0,1"),
        ("passes/g/d.csv", 4, "2024-02-30 00:39:36,2,1"),
        ("passes/g/d.csv", 5, "2024-04-01 00:39:36,2"),
        ("passes/g/d.csv", 6, "   "),
        ("passes/g/d.csv", 7, "2024-04-01 00:39:36,２,1"),
    ]
    c = {r.line_no: (r.kind, r.reason) for r in landing.parsed(_lines(spark, rows), "passes").collect()}
    assert c == {
        1: ("header", None), 2: ("valid", None), 3: ("invalid", "bad_tollgate"), 4: ("invalid", "bad_time"),
        5: ("invalid", "too_few_fields"), 6: ("blank", None), 7: ("invalid", "bad_tollgate"),
    }


def test_volume_job_writes_ordered_csv(spark, small, scratch):
    out = L.pass_files_volume_job(spark, small, output_dir=scratch)
    text = [l for p in sorted(glob.glob(f"{scratch}/volume_csv/part-*")) for l in open(p).read().splitlines()]
    assert text[0] == "tollgate_id,time_window,direction,volume"
    assert len(text) == out.count() + 1
    keys = [(l.split(",")[1][:19], int(l.split(",")[0]), int(l.split(",")[2])) for l in text[1:]]
    assert keys == sorted(keys)
    total = out.agg(F.sum("volume")).first()[0]
    assert total == L.ingest_pass_files(spark, small).count()


def test_daily_run_rerun_replaces(spark, small, scratch):
    a = L.daily_forecast_run(spark, small, output_dir=scratch).count()
    b = L.daily_forecast_run(spark, small, output_dir=scratch).count()
    assert a == b == spark.read.parquet(f"{scratch}/forecasts").count()
    assert a > 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (L.feature_files_job, L.FEATURE_FILES_JOB_SQL),
        (L.score_feature_files, L.SCORE_FEATURE_FILES_SQL),
        (L.daily_forecast_run, L.DAILY_FORECAST_RUN_SQL),
    ],
    ids=["feature_files_job", "score_feature_files", "daily_forecast_run"],
)
def test_file_jobs_match_sql(spark, small, data_root, job, sql):
    assert_same(job(spark, small), small, sql)
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_delivered_files_read_as_numbered_lines(spark, scratch):
    import os

    # Files made up for the test: a byte-order mark, CRLF ends, a blank line and a long body.
    os.makedirs(f"{scratch}/volumes/gate_00001")
    a = ["﻿tollgate_id,time_window,direction,volume\r", "1,2024-01-01 08:20:00||2024-01-01 08:40:00,0,13\r", ""]
    b = [f"{i},x" for i in range(1, 3001)]
    with open(f"{scratch}/volumes/gate_00001/a.csv", "w", newline="") as fh:
        fh.write("\n".join(a) + "\n")
    with open(f"{scratch}/volumes/b.csv", "w") as fh:
        fh.write("\n".join(b) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = landing.read_delivered_files(spark, f"{scratch}/volumes", base=scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    rows = {(r.file_name, r.line_no): r.line_text for r in got}
    a[0] = a[0].lstrip("\ufeff")
    assert rows == {
        **{("volumes/gate_00001/a.csv", i + 1): t for i, t in enumerate(a)},
        **{("volumes/b.csv", i + 1): t for i, t in enumerate(b)},
    }


def _exchanged(df):
    """Columns that the plan moves between tasks, other than by broadcast."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if " Exchange " in line or "+- Exchange" in line]


def test_raw_lines_stay_in_their_task_and_other_feeds_are_not_listed(spark, scratch):
    import os

    for feed, line in (("passes", "2024-04-01 00:00:01,1,0"), ("volumes", "x"), ("weather", "y")):
        os.makedirs(f"{scratch}/{feed}/a b")
        with open(f"{scratch}/{feed}/a b/1.csv", "w") as fh:
            fh.write(f"{line}\n" * 3)
    passes = L.ingest_pass_files(spark, scratch, csv_dir=scratch)
    assert not _exchanged(passes)
    assert [(r.line_no, r.tollgate_id) for r in passes.orderBy("line_no").collect()] == [(n, 1) for n in (1, 2, 3)]
    plain = landing.delivered_lines(spark, scratch, scratch, ["passes"], numbered=False)
    assert not _exchanged(plain)
    assert len(plain.inputFiles()) == 1 and "/passes/" in plain.inputFiles()[0]
    assert L.pass_files_volume_job(spark, scratch, csv_dir=scratch).collect()[0].volume == 3
    report = {r.feed: r.lines for r in L.landing_validation_report(spark, scratch, csv_dir=scratch).collect()}
    assert report == {"passes": 3, "volumes": 3, "weather": 3}


def test_lines_are_numbered_alike_without_a_broadcast(spark, scratch, monkeypatch):
    for name in "ab":
        with open(f"{scratch}/{name}.csv", "w") as fh:
            fh.write("".join(f"{name}{i}\n" for i in range(1, 2001)))
    monkeypatch.setattr(landing, "MOST_BROADCAST_BLOCKS", 0)
    lines = landing.read_delivered_files(spark, scratch, scratch).collect()
    assert len(lines) == 4000 and all(r.line_text == f"{r.file_name[0]}{r.line_no}" for r in lines)

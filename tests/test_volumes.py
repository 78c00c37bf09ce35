import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tollcast.operators.passes import window_counts
from tollcast.plans import volumes as V


CASES = [
    (V.window_volumes, V.WINDOW_VOLUMES_SQL),
    (V.hourly_volumes, V.HOURLY_VOLUMES_SQL),
    (V.deduplicated_window_volumes, V.DEDUPLICATED_WINDOW_VOLUMES_SQL),
    (V.pass_validation_report, V.PASS_VALIDATION_REPORT_SQL),
    (V.late_pass_report, V.LATE_PASS_REPORT_SQL),
    (V.repeated_pass_report, V.REPEATED_PASS_REPORT_SQL),
    (V.window_dense_rank, V.WINDOW_DENSE_RANK_SQL),
    (V.window_gap_report, V.WINDOW_GAP_REPORT_SQL),
    (V.series_coverage, V.SERIES_COVERAGE_SQL),
    (V.peak_windows_top5, V.PEAK_WINDOWS_TOP5_SQL),
    (V.slot_profile, V.SLOT_PROFILE_SQL),
    (V.seasonal_naive_error, V.SEASONAL_NAIVE_ERROR_SQL),
    (V.volume_file_lines, V.VOLUME_FILE_LINES_SQL),
    (V.volume_box_stats, V.VOLUME_BOX_STATS_SQL),
    (V.volume_outlier_windows, V.VOLUME_OUTLIER_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, data_root, job, sql):
    assert_same(job(spark, small), small, sql)
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_window_hand_cases(spark):
    t = dt.datetime
    rows = [
        (t(2024, 1, 1, 0, 0, 0), 1, 0),
        (t(2024, 1, 1, 0, 19, 59), 1, 0),
        (t(2024, 1, 1, 0, 5, 0), 1, 1),
        (t(2024, 1, 1, 0, 20, 0), 1, 0),
        (t(2024, 1, 1, 0, 20, 0), 1, 0),
        (t(2024, 1, 1, 1, 0, 0), 1, 0),
        (t(2024, 1, 1, 23, 59, 59), 3, 1),
    ]
    df = spark.createDataFrame(rows, "pass_time timestamp_ntz, tollgate_id int, direction int")
    got = {(r.tollgate_id, r.direction, r.window_start): (r.window_end, r.volume) for r in window_counts(df).collect()}
    assert got == {
        (1, 0, t(2024, 1, 1, 0, 0)): (t(2024, 1, 1, 0, 20), 2),
        (1, 1, t(2024, 1, 1, 0, 0)): (t(2024, 1, 1, 0, 20), 1),
        (1, 0, t(2024, 1, 1, 0, 20)): (t(2024, 1, 1, 0, 40), 2),
        (1, 0, t(2024, 1, 1, 1, 0)): (t(2024, 1, 1, 1, 20), 1),
        (3, 1, t(2024, 1, 1, 23, 40)): (t(2024, 1, 2, 0, 0), 1),
    }


def test_volume_sum_equals_valid_rows(spark, small):
    from tollcast.operators.passes import valid_passes
    from tollcast.sources.tables import read_passes

    total = V.window_volumes(spark, small).agg(F.sum("volume")).first()[0]
    assert total == valid_passes(read_passes(spark, small)).count()


def test_approx_quantiles_within_rank_error(spark, small):
    import math

    vols = V.window_volumes(spark, small).collect()
    by = {}
    for r in vols:
        by.setdefault((r.tollgate_id, r.direction), []).append(r.volume)
    for r in V.approx_volume_quantiles(spark, small).collect():
        vals = sorted(by[(r.tollgate_id, r.direction)])
        n = len(vals)
        assert r.n == n
        for name, p in [("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)]:
            q = getattr(r, name)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_written_outputs(spark, small, scratch):
    import glob

    out = V.window_volumes(spark, small, output_dir=scratch)
    parts = sorted(glob.glob(f"{scratch}/volume_csv/part-*"))
    text = "".join(open(p).read() for p in parts).splitlines()
    assert text[0] == "tollgate_id,time_window,direction,volume"
    assert len(text) == out.count() + 1
    starts = [line.split(",")[1][:19] for line in text[1:]]
    assert starts == sorted(starts)
    assert spark.read.parquet(f"{scratch}/quarantine").count() > 0


def test_delay_quantiles_within_rank_error(spark, small):
    import math

    from tollcast.sources.tables import read_passes

    rows = read_passes(spark, small).filter(F.col("pass_time").isNotNull()).select(
        "tollgate_id", F.timestamp_diff("SECOND", "pass_time", "received_at").alias("d")
    ).collect()
    by = {}
    for r in rows:
        by.setdefault(r.tollgate_id, []).append(r.d)
    for r in V.approx_delivery_delay_quantiles(spark, small).collect():
        vals = sorted(by[r.tollgate_id])
        n = len(vals)
        assert r.rows == n and r.max_delay == vals[-1]
        for name, p in [("p50", 0.5), ("p95", 0.95), ("p99", 0.99)]:
            q = getattr(r, name)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.005 * n


def test_counting_plan_prunes_columns_and_pushes_filters(spark, small):
    plan = V.window_volumes(spark, small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<pass_time:timestamp_ntz,tollgate_id:int,direction:int>" in plan
    assert "GreaterThanOrEqual(tollgate_id,1)" in plan and "In(direction, [0,1])" in plan
    assert "SinglePartition" not in plan

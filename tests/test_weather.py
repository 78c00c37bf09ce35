import datetime as dt

import pytest

from tests.oracle import assert_same
from tollcast.operators.weather import SENTINEL, repair_both, repair_nearest
from tollcast.plans import weather as W

CASES = [
    (W.repair_wind_direction, W.REPAIR_WIND_DIRECTION_SQL),
    (W.repair_wind_direction_sequential, W.REPAIR_WIND_DIRECTION_SEQUENTIAL_SQL),
    (W.wind_repair_audit, W.WIND_REPAIR_AUDIT_SQL),
    (W.weather_date_rank, W.WEATHER_DATE_RANK_SQL),
    (W.wind_rank_scatter, W.WIND_RANK_SCATTER_SQL),
    (W.weather_box_stats, W.WEATHER_BOX_STATS_SQL),
    (W.weather_box_outliers, W.WEATHER_BOX_OUTLIERS_SQL),
    (W.wind_box_after_repair, W.WIND_BOX_AFTER_REPAIR_SQL),
    (W.sentinel_run_report, W.SENTINEL_RUN_REPORT_SQL),
    (W.weather_conflicts, W.WEATHER_CONFLICTS_SQL),
    (W.latest_weather_readings, W.LATEST_WEATHER_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, data_root, job, sql):
    assert_same(job(spark, small), small, sql)
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def _series(spark, values, days=1):
    """Readings every three hours; several days so the repair crosses day buckets."""
    rows = []
    for i, v in enumerate(values):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=(i * 3) // 24 if days > 1 else 0)
        h = (i * 3) % 24 if days > 1 else i
        rows.append((d, h, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), 1.0, 1.0, None if v is None else float(v), 1.0, 1.0, 1.0, 0.0))
    schema = ("obs_date date, obs_hour int, issued_at timestamp_ntz, pressure double, sea_pressure double, "
              "wind_direction double, wind_speed double, temperature double, rel_humidity double, precipitation double")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("days", [1, 3])
def test_repair_hand_cases(spark, days):
    S = SENTINEL
    w = _series(spark, [10, S, 30, S, S, 50, 350, S, 10], days)
    both = repair_both(w).orderBy("pos").collect()
    assert [r.repaired_nearest for r in both] == [10, 20, 30, 40, 40, 50, 350, 180, 10]
    assert [r.repaired_sequential for r in both] == [10, 20, 30, 499523.5, 249786.75, 50, 350, 180, 10]
    edge = repair_both(_series(spark, [S, 5, S], days)).orderBy("pos").collect()
    assert [r.repaired_nearest for r in edge] == [5, 5, 5]
    assert [r.repaired_sequential for r in edge] == [None, 5, None]


def test_nearest_keeps_null_and_never_emits_sentinel(spark):
    S = SENTINEL
    w = _series(spark, [None, S, S, None, 20.0, S], 3)
    got = [r.wind_direction for r in repair_nearest(w).orderBy("issued_at").collect()]
    assert got == [None, 20.0, 20.0, None, 20.0, 20.0]


def _nearest_loop(values, s):
    out = []
    for i, v in enumerate(values):
        if v != s:
            out.append(v)
            continue
        before = next((x for x in reversed(values[:i]) if x is not None and x != s), None)
        after = next((x for x in values[i + 1:] if x is not None and x != s), None)
        if before is not None and after is not None:
            out.append((before + after) / 2)
        else:
            out.append(before if before is not None else after)
    return out


def _sequential_loop(values, s):
    out = list(values)
    for i, v in enumerate(values):
        if v == s:
            prev = out[i - 1] if i > 0 else None
            nxt = values[i + 1] if i + 1 < len(values) else None
            out[i] = None if prev is None or nxt is None else (prev + nxt) / 2
    return out


def test_repairs_match_the_loops_on_random_series(spark):
    rng = __import__("random").Random(11)
    S = SENTINEL
    for _ in range(6):
        n = rng.randint(1, 30)
        values = [rng.choice([S, S, None, float(rng.randint(0, 359))]) for _ in range(n)]
        both = repair_both(_series(spark, values, 3)).orderBy("pos").collect()
        near = [r.repaired_nearest for r in both]
        seq = [r.repaired_sequential for r in both]
        for got, want in ((near, _nearest_loop(values, S)), (seq, _sequential_loop(values, S))):
            assert len(got) == len(want)
            for g, w in zip(got, want):
                assert (g is None and w is None) or abs(g - w) <= 1e-6 * max(1.0, abs(w)), (values, got, want)


def test_merging_deliveries_one_by_one_equals_merging_all(spark, small):
    from pyspark.sql import functions as F

    from tollcast.operators.weather import merge_latest
    from tollcast.sources.tables import read_weather

    w = read_weather(spark, small)
    bucket = F.pmod(F.xxhash64(*w.columns), F.lit(3))
    parts = [w.filter(bucket == i) for i in range(3)]
    parts = [parts[2], parts[0], parts[1], parts[0]]  # out of order, one delivery twice
    table = merge_latest(parts[0])
    for p in parts[1:]:
        table = merge_latest(table.unionByName(p.withColumn("conflict", F.lit(False))))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, merge_latest(w).collect()))

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tollcast.operators.features import add_lags, fit_ranges, join_weather
from tollcast.plans import features as P

CASES = [
    (P.volume_weather_join, P.VOLUME_WEATHER_JOIN_SQL),
    (P.weather_join_coverage, P.WEATHER_JOIN_COVERAGE_SQL),
    (P.feature_ranges, P.FEATURE_RANGES_SQL),
    (P.scale_with_training_ranges, P.SCALE_WITH_TRAINING_RANGES_SQL),
    (P.previous_window_volume, P.PREVIOUS_WINDOW_VOLUME_SQL),
    (P.previous_window_volume_global, P.PREVIOUS_WINDOW_VOLUME_GLOBAL_SQL),
    (P.same_slot_previous_day, P.SAME_SLOT_PREVIOUS_DAY_SQL),
    (P.build_features, P.BUILD_FEATURES_SQL),
    (P.build_features_reference, P.BUILD_FEATURES_REFERENCE_SQL),
    (P.holdout_split, P.HOLDOUT_SPLIT_SQL),
    (P.range_drift_report, P.RANGE_DRIFT_REPORT_SQL),
    (P.feature_correlations, P.FEATURE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, data_root, job, sql):
    assert_same(job(spark, small), small, sql)
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


WEATHER_SCHEMA = (
    "obs_date date, obs_hour int, issued_at timestamp_ntz, pressure double, sea_pressure double, "
    "wind_direction double, wind_speed double, temperature double, rel_humidity double, precipitation double"
)
VOLUME_SCHEMA = "tollgate_id int, direction int, window_start timestamp_ntz, window_end timestamp_ntz, volume bigint"


def test_join_hand_cases(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    weather = spark.createDataFrame(
        [(d1, h, dt.datetime(2024, 1, 1, h), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0) for h in (0, 3, 4, 23)], WEATHER_SCHEMA
    )
    starts = [dt.datetime(2024, 1, 1, h) for h in (0, 2, 3, 4, 7, 23)] + [dt.datetime(2024, 1, 2, 0)]
    vols = spark.createDataFrame(
        [(1, 0, s, s + dt.timedelta(minutes=20), 5) for s in starts], VOLUME_SCHEMA
    )
    got = {}
    for r in join_weather(vols, weather).collect():
        got.setdefault((r.window_date, r.window_hour), []).append(r.obs_hour)
    assert {k: sorted(v) for k, v in got.items()} == {
        (d1, 0): [0], (d1, 2): [0], (d1, 3): [3], (d1, 4): [3, 4], (d1, 23): [23]
    }
    assert (d2, 0) not in got


def _lag_input(spark):
    rows = []
    v = 1
    for gate in (1, 2):
        for day in (1, 2):
            for minute in (0, 20):
                s = dt.datetime(2024, 1, day, 0, minute)
                rows.append((gate, 0, s, s + dt.timedelta(minutes=20), v, s.date(), 0, minute, 0,
                             dt.datetime(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 1))
                v += 1
    schema = (VOLUME_SCHEMA + ", window_date date, window_hour int, window_minute int, obs_hour int, "
              "issued_at timestamp_ntz, pressure double, sea_pressure double, wind_direction double, "
              "wind_speed double, temperature double, rel_humidity double, precipitation double, reading_seq int")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    "scope,expected",
    [
        ("series", [(3, 2, 1), (4, 3, 2), (7, 6, 5), (8, 7, 6)]),
        ("global", [(4, 3, 2), (5, 4, 3), (6, 5, 4), (7, 6, 5), (8, 7, 6)]),
    ],
)
def test_lag_hand_cases(spark, scope, expected):
    out = add_lags(_lag_input(spark), "volume", scope).na.drop(subset=["prev_volume", "prev_day_volume"])
    got = sorted((r.volume, r.prev_volume, r.prev_day_volume) for r in out.collect())
    assert got == expected


def test_split_is_exact_and_reproducible(spark, small):
    a = P.holdout_split(spark, small)
    n = a.count()
    train = a.filter(F.col("split") == "train").count()
    assert train == int(0.8 * n + 0.5)
    b = P.assign_split(P.feature_table(spark, small).repartition(7), 0.8, 42)
    key = ["tollgate_id", "direction", "window_start", "obs_hour", "volume", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    c = P.assign_split(P.feature_table(spark, small), 0.8, 7)
    assert sorted(map(tuple, a.select(*key).collect())) != sorted(map(tuple, c.select(*key).collect()))


def test_feature_outputs_written(spark, small, scratch):
    import glob

    stored = P.build_features(spark, small, output_dir=scratch)
    lines = [l for p in sorted(glob.glob(f"{scratch}/feature_csv/part-*")) for l in open(p).read().splitlines()]
    assert len(lines) == stored.count()
    assert all(len(l.split(",")) == 11 for l in lines)


@pytest.mark.parametrize("n,fraction", [(1, 0.8), (7, 0.8), (10, 0.8), (333, 0.1), (333, 0.95), (1000, 0.5)])
def test_split_sizes_are_exact_with_duplicates(spark, n, fraction):
    import datetime as _d

    # Feature-shaped rows made up for the test; every fifth row is repeated.
    base = [(1 + i % 3, i % 2, _d.datetime(2024, 1, 1) + _d.timedelta(minutes=20 * (i // 6)), 6 * (i % 4),
             *([0.5] * 9), i / n) for i in range(n)]
    rows = base + [base[i] for i in range(0, n, 5)]
    schema = ("tollgate_id int, direction int, window_start timestamp_ntz, obs_hour int, precipitation double, "
              "pressure double, sea_pressure double, rel_humidity double, wind_direction double, wind_speed double, "
              "temperature double, prev_volume double, prev_day_volume double, volume double")
    df = spark.createDataFrame(rows, schema)
    a = P.assign_split(df, fraction, 42)
    b = P.assign_split(df.repartition(5), fraction, 42)
    assert a.filter(F.col("split") == "train").count() == int(fraction * len(rows) + 0.5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_ranges_ignore_nan(spark):
    rows = [(1.0, float("nan")), (float("nan"), None), (3.0, float("nan"))]
    ranges = fit_ranges(spark.createDataFrame(rows, "a double, b double"), ["a", "b"])
    assert [tuple(r) for r in ranges.collect()] == [("a", 1.0, 3.0, 2), ("b", None, None, 0)]

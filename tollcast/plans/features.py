"""Feature jobs: volumes joined to repaired weather, scaled, lagged and split."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.operators.features import (
    FEATURE_TABLE,
    FEATURES,
    JOINED,
    SCALED,
    SERIES,
    feature_rows,
    fit_ranges,
    join_weather,
    lag_across_series,
    lag_within,
    previous_day_order,
    previous_window_order,
    readings_per_window,
    scale,
)
from tollcast.operators.ordering import global_row_number
from tollcast.operators.weather import repair_nearest, repair_sequential
from tollcast.plans.volumes import WINDOW_VOLUMES_SQL, volumes_from_passes
from tollcast.plans.weather import REPAIR_WIND_DIRECTION_SEQUENTIAL_SQL, REPAIR_WIND_DIRECTION_SQL
from tollcast.session import cut_lineage
from tollcast.sources.tables import MEASURES, read_passes, read_weather
from tollcast.sources.writers import write_csv, write_table

# Default split between training and test periods.
CUTOFF = "2024-03-25 00:00:00"


def _ts(value: str | _dt.datetime | None):
    if value is None or isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(value)


def in_period(col: str = "window_start", start=None, end=None):
    """Half-open period condition on a timestamp column (no bound when None)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(_ts(start)).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(_ts(end)).cast("timestamp_ntz"))
    return cond


def joined_rows(spark: SparkSession, folder: str, repair: str = "nearest", valid_hours: int = 3) -> DataFrame:
    """Window volumes joined to the repaired weather readings valid for them.

    The joined table (one row per window and reading, far smaller than the
    pass records) is stored in the checkpoint folder, so the jobs that read
    it several times scan and count the passes once.
    """
    weather = read_weather(spark, folder)
    weather = repair_nearest(weather) if repair == "nearest" else repair_sequential(weather)
    return cut_lineage(join_weather(volumes_from_passes(read_passes(spark, folder)), weather, valid_hours))


def features_from(
    volumes: DataFrame,
    weather: DataFrame,
    ranges: DataFrame | None = None,
    scope: str = "series",
    repair: str = "nearest",
    valid_hours: int = 3,
    keep=(),
) -> DataFrame:
    """The feature job: repair, join, scale, lag, drop incomplete rows, project.

    ``ranges`` (long form: column_name, min_value, max_value) scales with
    stored or training ranges; ``None`` fits them on the joined rows.
    ``keep`` names extra joined columns to carry along (``observed_volume`` is
    the unscaled count).
    """
    fixed = repair_nearest(weather) if repair == "nearest" else repair_sequential(weather)
    joined = join_weather(volumes, fixed, valid_hours).withColumn("observed_volume", F.col("volume"))
    if ranges is None or scope == "global":
        # Read more than once below (fitting ranges, cross-series carries): store it once.
        joined = cut_lineage(joined)
    if ranges is None:
        ranges = fit_ranges(joined)
    return cut_lineage(feature_rows(scale(joined, ranges), scope, keep))


def feature_table(
    spark: SparkSession,
    folder: str,
    ranges: DataFrame | None = None,
    scope: str = "series",
    repair: str = "nearest",
    keep=(),
) -> DataFrame:
    return features_from(
        volumes_from_passes(read_passes(spark, folder)), read_weather(spark, folder), ranges, scope, repair, keep=keep
    )


def ranges_and_features(spark: SparkSession, folder: str, end=None) -> tuple[DataFrame, DataFrame]:
    """Ranges fitted on the joined rows before ``end`` (all by default), and all feature rows scaled with them.

    The feature rows keep ``window_end`` and the unscaled ``observed_volume``.
    Both come from the same stored join, so the passes are counted once.
    """
    joined = joined_rows(spark, folder).withColumn("observed_volume", F.col("volume"))
    ranges = cut_lineage(fit_ranges(joined.filter(in_period("window_start", end=end))))
    return ranges, cut_lineage(feature_rows(scale(joined, ranges), keep=("window_end", "observed_volume")))


def volume_weather_join(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Each window volume with every repaired reading valid for it (same date, hour within three hours)."""
    joined = joined_rows(spark, folder).select(*JOINED)
    if output_dir is not None:
        return write_table(joined, f"{output_dir}/volume_weather_join")
    return joined


_READING_ORDER = (
    "issued_at NULLS FIRST, pressure NULLS FIRST, sea_pressure NULLS FIRST, wind_direction NULLS FIRST, "
    "wind_speed NULLS FIRST, temperature NULLS FIRST, rel_humidity NULLS FIRST, precipitation NULLS FIRST"
)
_TIES = _READING_ORDER + ", seq"
_MEASURE_LIST = ", ".join(MEASURES)


def _join_sql(repair_sql: str, volumes_sql: str = WINDOW_VOLUMES_SQL) -> str:
    return f"""
vol AS ({volumes_sql}),
rw AS (SELECT *, row_number() OVER (PARTITION BY obs_date ORDER BY obs_hour, {_READING_ORDER}) AS seq
       FROM ({repair_sql})),
j AS (SELECT v.tollgate_id, v.direction, v.window_start, v.window_end, v.volume,
             CAST(v.window_start AS DATE) AS window_date, CAST(hour(v.window_start) AS INTEGER) AS window_hour,
             CAST(minute(v.window_start) AS INTEGER) AS window_minute, w.obs_hour, w.issued_at,
             w.pressure, w.sea_pressure, w.wind_direction, w.wind_speed, w.temperature, w.rel_humidity,
             w.precipitation, w.seq
      FROM vol v JOIN rw w ON CAST(v.window_start AS DATE) = w.obs_date
       AND hour(v.window_start) BETWEEN w.obs_hour AND w.obs_hour + 2)
"""


VOLUME_WEATHER_JOIN_SQL = "WITH " + _join_sql(REPAIR_WIND_DIRECTION_SQL) + "SELECT * EXCLUDE (seq) FROM j"


def weather_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the weather join drops (no reading) or repeats (several readings)."""
    counted = readings_per_window(volumes_from_passes(read_passes(spark, folder)), read_weather(spark, folder))
    return counted.filter((F.col("readings") == 0) | (F.col("readings") >= 2)).select(
        *SERIES, "window_start", "volume", "readings"
    )


WEATHER_JOIN_COVERAGE_SQL = f"""
WITH vol AS ({WINDOW_VOLUMES_SQL})
SELECT * FROM (
  SELECT v.tollgate_id, v.direction, v.window_start, v.volume,
         (SELECT count(*) FROM weather_obs w WHERE w.obs_date = CAST(v.window_start AS DATE)
            AND hour(v.window_start) BETWEEN w.obs_hour AND w.obs_hour + 2)::BIGINT AS readings
  FROM vol v) WHERE readings = 0 OR readings >= 2
"""


def _ranges_sql(source: str, where: str = "TRUE") -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, "
        f"count({c})::BIGINT AS present FROM {source} WHERE {where}"
        for c in SCALED
    )
    return parts


def feature_ranges(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Min-max ranges of the label and the seven measures over joined rows in a half-open period."""
    joined = joined_rows(spark, folder).filter(in_period("window_start", start, end))
    return fit_ranges(joined)


FEATURE_RANGES_SQL = "WITH " + _join_sql(REPAIR_WIND_DIRECTION_SQL) + _ranges_sql("j")


def _scaled_sql(source: str, ranges: str) -> str:
    cols = []
    for c in SCALED:
        lo = f"(SELECT min_value FROM {ranges} WHERE column_name = '{c}')"
        hi = f"(SELECT max_value FROM {ranges} WHERE column_name = '{c}')"
        cols.append(
            f"CASE WHEN {hi} = {lo} THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
            f"ELSE ({c}::DOUBLE - {lo}) / ({hi} - {lo}) END AS {c}"
        )
    return (
        "SELECT tollgate_id, direction, window_start, window_end, window_date, window_hour, window_minute, "
        f"obs_hour, issued_at, seq, {', '.join(cols)} FROM {source}"
    )


def scale_with_training_ranges(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Joined rows of the test period scaled with ranges fitted on the training period only."""
    joined = joined_rows(spark, folder)
    ranges = fit_ranges(joined.filter(in_period("window_start", end=cutoff)))
    test = joined.filter(in_period("window_start", start=cutoff))
    return scale(test, ranges).select(*SERIES, "window_start", "obs_hour", *SCALED)


SCALE_WITH_TRAINING_RANGES_SQL = (
    "WITH " + _join_sql(REPAIR_WIND_DIRECTION_SQL)
    + f", r AS ({_ranges_sql('j', f'window_start < TIMESTAMP {CUTOFF!r}')}),"
    + f" s AS ({_scaled_sql(f'(SELECT * FROM j WHERE window_start >= TIMESTAMP {CUTOFF!r})', 'r')})"
    + " SELECT tollgate_id, direction, window_start, obs_hour, " + ", ".join(SCALED) + " FROM s"
)


def previous_window_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Each joined row with the unscaled volume of the previous observed window of its series."""
    j = joined_rows(spark, folder)
    out = lag_within(j, "volume", SERIES, previous_window_order(), "prev_volume")
    return out.select(*SERIES, "window_start", "obs_hour", "volume", "prev_volume")


PREVIOUS_WINDOW_VOLUME_SQL = "WITH " + _join_sql(REPAIR_WIND_DIRECTION_SQL) + f"""
SELECT tollgate_id, direction, window_start, obs_hour, volume,
       lag(volume) OVER (PARTITION BY tollgate_id, direction ORDER BY window_start, obs_hour, {_TIES}) AS prev_volume
FROM j
"""


def previous_window_volume_global(spark: SparkSession, folder: str) -> DataFrame:
    """The previous-window lag over one sequence of all series: each series starts with the previous one's last volume."""
    j = joined_rows(spark, folder)
    out = lag_across_series(j, "volume", [], SERIES, previous_window_order(), "prev_volume")
    return out.select(*SERIES, "window_start", "obs_hour", "volume", "prev_volume")


PREVIOUS_WINDOW_VOLUME_GLOBAL_SQL = "WITH " + _join_sql(REPAIR_WIND_DIRECTION_SQL) + f"""
SELECT tollgate_id, direction, window_start, obs_hour, volume,
       lag(volume) OVER (ORDER BY tollgate_id, direction, window_start, obs_hour, {_TIES}) AS prev_volume
FROM j
"""


def same_slot_previous_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each joined row with the unscaled volume of the same time of day on the previous observed day."""
    j = joined_rows(spark, folder)
    out = lag_within(j, "volume", [*SERIES, "window_hour", "window_minute"], previous_day_order(), "prev_day_volume")
    return out.select(*SERIES, "window_start", "obs_hour", "volume", "prev_day_volume")


SAME_SLOT_PREVIOUS_DAY_SQL = "WITH " + _join_sql(REPAIR_WIND_DIRECTION_SQL) + f"""
SELECT tollgate_id, direction, window_start, obs_hour, volume,
       lag(volume) OVER (PARTITION BY tollgate_id, direction, window_hour, window_minute
                         ORDER BY window_date, obs_hour, {_TIES}) AS prev_day_volume
FROM j
"""


def write_features(features: DataFrame, output_dir: str) -> DataFrame:
    """Write the feature table and the headerless feature CSV (ten features, label last)."""
    stored = write_table(features, f"{output_dir}/features")
    write_csv(stored.select(*FEATURES, "volume"), f"{output_dir}/feature_csv", header=False)
    return stored


def build_features(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The feature job: repaired weather joined to window volumes, scaled, lagged per series, complete rows only."""
    features = feature_table(spark, folder)
    if output_dir is not None:
        return write_features(features, output_dir)
    return features


_FEATURE_COLUMNS = ", ".join(FEATURE_TABLE)
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_TABLE)


def features_sql(
    ranges_where: str = "TRUE",
    ranges_body: str | None = None,
    repair_sql: str = REPAIR_WIND_DIRECTION_SQL,
    volumes_sql: str = WINDOW_VOLUMES_SQL,
) -> str:
    ranges_body = ranges_body or _ranges_sql("j", ranges_where)
    return (
        "WITH " + _join_sql(repair_sql, volumes_sql)
        + f", r AS ({ranges_body}), s AS ({_scaled_sql('j', 'r')}),"
        + f"""
l AS (SELECT *,
        lag(volume) OVER (PARTITION BY tollgate_id, direction ORDER BY window_start, obs_hour, {_TIES}) AS prev_volume,
        lag(volume) OVER (PARTITION BY tollgate_id, direction, window_hour, window_minute
                          ORDER BY window_date, obs_hour, {_TIES}) AS prev_day_volume
      FROM s)
SELECT {_FEATURE_COLUMNS} FROM l WHERE {_NOT_NULL}
"""
    )


BUILD_FEATURES_SQL = features_sql()


def build_features_reference(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Feature rows in the cross-series layout: sequential repair, lags across series, a drop between the lags."""
    features = feature_table(spark, folder, scope="global", repair="sequential")
    if output_dir is not None:
        return write_features(features, output_dir)
    return features


_ALL_NOT_NULL = " AND ".join(
    f"{c} IS NOT NULL"
    for c in ("tollgate_id", "direction", "window_start", "window_end", "window_date", "window_hour",
              "window_minute", "obs_hour", "issued_at", "seq", *SCALED, "prev_volume")
)

BUILD_FEATURES_REFERENCE_SQL = (
    "WITH " + _join_sql(REPAIR_WIND_DIRECTION_SEQUENTIAL_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1))
    + f", r AS ({_ranges_sql('j')}), s AS ({_scaled_sql('j', 'r')}),"
    + f"""
l1 AS (SELECT *, lag(volume) OVER (ORDER BY tollgate_id, direction, window_start, obs_hour, {_TIES}) AS prev_volume
       FROM s),
d1 AS (SELECT * FROM l1 WHERE {_ALL_NOT_NULL}),
l2 AS (SELECT *, lag(volume) OVER (PARTITION BY window_hour, window_minute
                                   ORDER BY tollgate_id, direction, window_date, obs_hour, {_TIES}) AS prev_day_volume
       FROM d1)
SELECT {_FEATURE_COLUMNS} FROM l2 WHERE {_NOT_NULL}
"""
)


def split_key(seed: int, key=None):
    """Text hashed to place a row: the seed and the row's key values, or those of the columns ``key``."""
    if key is not None:
        return F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in key])
    return F.concat_ws(
        "|",
        F.lit(str(seed)),
        F.col("tollgate_id").cast("string"),
        F.col("direction").cast("string"),
        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
        F.col("obs_hour").cast("string"),
    )


def assign_split(features: DataFrame, fraction: float = 0.8, seed: int = 42, key=None) -> DataFrame:
    """Add ``split``: exactly floor(fraction * n + 0.5) rows 'train', the rest 'valid'.

    Rows are ranked by the MD5 of the seed and their key, ties broken by all
    values, so the split depends only on the seed and the rows, never on
    partitioning or row order.  Ranking uses 4096 hash-prefix buckets and a
    per-bucket offset table instead of one global sort.
    """
    cols = features.columns
    hashed = features.withColumn("_h", F.md5(split_key(seed, key))).withColumn("_bucket", F.substring("_h", 1, 3))
    ranked = global_row_number(hashed, "_bucket", ["_h", *cols], "_rank", total="_n")
    n_train = F.floor(F.lit(fraction) * F.col("_n") + F.lit(0.5))
    return ranked.select(*cols, F.when(F.col("_rank") <= n_train, "train").otherwise("valid").alias("split"))


def holdout_split(spark: SparkSession, folder: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Feature rows split into exact-size training and validation parts, reproducibly from a seed."""
    return assign_split(feature_table(spark, folder), fraction, seed)


HOLDOUT_SPLIT_SQL = BUILD_FEATURES_SQL.replace(f"SELECT {_FEATURE_COLUMNS} FROM l WHERE {_NOT_NULL}", f"""
, f AS (SELECT {_FEATURE_COLUMNS} FROM l WHERE {_NOT_NULL}),
h AS (SELECT *, md5(concat_ws('|', '42', tollgate_id, direction, strftime(window_start, '%Y-%m-%d %H:%M:%S'),
                             obs_hour)) AS hv FROM f)
SELECT {_FEATURE_COLUMNS},
       CASE WHEN row_number() OVER (ORDER BY hv, {_FEATURE_COLUMNS}) <= floor(0.8 * count(*) OVER () + 0.5)
            THEN 'train' ELSE 'valid' END AS split
FROM h
""").replace("FROM s)\n, f AS", "FROM s), f AS")


def range_drift_report(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Training and test ranges of each scaled column, and test values outside the training range."""
    j = joined_rows(spark, folder)
    is_train = in_period("window_start", end=cutoff)
    aggs = []
    for c in SCALED:
        x = F.col(c).cast("double")
        aggs += [
            F.min(F.when(is_train, x)).alias(f"{c}__train_min"),
            F.max(F.when(is_train, x)).alias(f"{c}__train_max"),
            F.min(F.when(~is_train, x)).alias(f"{c}__test_min"),
            F.max(F.when(~is_train, x)).alias(f"{c}__test_max"),
        ]
    wide = j.agg(*aggs)
    test = j.filter(~is_train).crossJoin(F.broadcast(wide))
    counts = test.agg(
        *[F.count(F.when(F.col(c) < F.col(f"{c}__train_min"), 1)).alias(f"{c}__below") for c in SCALED],
        *[F.count(F.when(F.col(c) > F.col(f"{c}__train_max"), 1)).alias(f"{c}__above") for c in SCALED],
    )
    both = wide.crossJoin(counts)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__train_min").alias("train_min"),
            F.col(f"{c}__train_max").alias("train_max"),
            F.col(f"{c}__test_min").alias("test_min"),
            F.col(f"{c}__test_max").alias("test_max"),
            F.col(f"{c}__below").alias("test_below"),
            F.col(f"{c}__above").alias("test_above"),
        )
        for c in SCALED
    ]
    return both.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


RANGE_DRIFT_REPORT_SQL = "WITH " + _join_sql(REPAIR_WIND_DIRECTION_SQL) + ", " + ", ".join(
    f"""d_{c} AS (SELECT '{c}' AS column_name,
  (SELECT min({c})::DOUBLE FROM j WHERE window_start < TIMESTAMP '{CUTOFF}') AS train_min,
  (SELECT max({c})::DOUBLE FROM j WHERE window_start < TIMESTAMP '{CUTOFF}') AS train_max,
  (SELECT min({c})::DOUBLE FROM j WHERE window_start >= TIMESTAMP '{CUTOFF}') AS test_min,
  (SELECT max({c})::DOUBLE FROM j WHERE window_start >= TIMESTAMP '{CUTOFF}') AS test_max)"""
    for c in SCALED
) + " " + " UNION ALL ".join(
    f"""SELECT d.*, (SELECT count(*) FROM j WHERE window_start >= TIMESTAMP '{CUTOFF}' AND {c} < d.train_min)::BIGINT
         AS test_below,
       (SELECT count(*) FROM j WHERE window_start >= TIMESTAMP '{CUTOFF}' AND {c} > d.train_max)::BIGINT AS test_above
FROM d_{c} d"""
    for c in SCALED
)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each feature with the label over all feature rows (null when constant)."""
    f = feature_table(spark, folder)
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop("volume").alias("_vy")]
    for c in FEATURES:
        aggs += [F.corr(F.col(c).cast("double"), "volume").alias(f"{c}__r"), F.var_pop(F.col(c).cast("double")).alias(f"{c}__v")]
    wide = f.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col("n").alias("rows"),
            F.when((F.col(f"{c}__v") > 0) & (F.col("_vy") > 0), F.col(f"{c}__r")).alias("correlation"),
        )
        for c in FEATURES
    ]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


FEATURE_CORRELATIONS_SQL = BUILD_FEATURES_SQL.replace(f"SELECT {_FEATURE_COLUMNS} FROM l WHERE {_NOT_NULL}", f"""
, f AS (SELECT {_FEATURE_COLUMNS} FROM l WHERE {_NOT_NULL})
""").replace("FROM s)\n, f AS", "FROM s), f AS") + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, count(*)::BIGINT AS rows,
       CASE WHEN var_pop({c}) > 0 AND var_pop(volume) > 0 THEN corr({c}, volume) END AS correlation FROM f"""
    for c in FEATURES
)

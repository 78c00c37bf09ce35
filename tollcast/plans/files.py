"""Jobs over delivered files: ingestion with quarantine, validation reports and file-to-forecast runs.

Every job reads the stored table of delivered lines in ``folder``, or the raw
files under ``csv_dir`` where that is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.functions.time import window_label
from tollcast.operators.features import FEATURES
from tollcast.operators.mlp import group_key, predict_columns, weights_frame
from tollcast.operators.passes import window_counts
from tollcast.plans.features import assign_split, features_sql, features_from, write_features
from tollcast.plans.models import LABEL, TRAIN_STEPS, forecasts_from, model_features_sql, score_sql, train_network
from tollcast.plans.weather import REPAIR_WIND_DIRECTION_SQL
from tollcast.plans.volumes import volume_lines
from tollcast.session import cut_lineage, run_folder
from tollcast.sources import landing
from tollcast.sources.models import load_model
from tollcast.sources.writers import write_lines, write_table


def _ingest(lines: DataFrame, feed: str, valid: DataFrame, output_dir: str | None, table: str) -> DataFrame:
    if output_dir is None:
        return valid
    write_table(landing.quarantine(landing.parsed(lines, feed)), f"{output_dir}/quarantine/{feed}")
    return write_table(valid, f"{output_dir}/{table}")


def ingest_pass_files(spark: SparkSession, folder: str, output_dir: str | None = None, csv_dir: str | None = None) -> DataFrame:
    """Typed passes from delivered pass files; invalid lines go to the quarantine with a reason."""
    lines = landing.delivered_lines(spark, folder, csv_dir, ["passes"])
    return _ingest(lines, "passes", landing.valid_passes(lines), output_dir, "passes")


# Shared DuckDB pieces: trimmed field i of the split line p, and the strict time test.
def _f(i: int) -> str:
    return f"regexp_replace(coalesce(p[{i}], ''), '^\\s+|\\s+$', '', 'g')"


def _strict_time(x: str) -> str:
    return (
        f"(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND substr({x}, 18, 2)::INT <= 59 AND try_strptime({x}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
    )


INGEST_PASS_FILES_SQL = f"""
WITH l AS (SELECT file_name, line_no,
                  replace(regexp_replace(regexp_replace(line_text, '\\r$', ''), '^' || chr(65279), ''), '"', '') AS t
           FROM landing_lines WHERE starts_with(file_name, 'passes/')),
s AS (SELECT *, string_split(t, ',') AS p FROM l),
g AS (SELECT *, {_f(1)} AS f1, {_f(2)} AS f2, {_f(3)} AS f3 FROM s)
SELECT file_name, line_no, try_strptime(f1, '%Y-%m-%d %H:%M:%S') AS pass_time,
       f2::INTEGER AS tollgate_id, f3::INTEGER AS direction
FROM g
WHERE NOT regexp_full_match(t, '\\s*') AND lower(f1) <> 'time' AND len(p) >= 3 AND {_strict_time('f1')}
  AND regexp_full_match(f2, '[0-9]+') AND try_cast(f2 AS INTEGER) >= 1 AND f3 IN ('0', '1')
"""


def ingest_volume_files(spark: SparkSession, folder: str, output_dir: str | None = None, csv_dir: str | None = None) -> DataFrame:
    """Typed 20-minute volumes from delivered volume files in either window-label layout."""
    lines = landing.delivered_lines(spark, folder, csv_dir, ["volumes"])
    return _ingest(lines, "volumes", landing.valid_volumes(lines), output_dir, "volumes")


INGEST_VOLUME_FILES_SQL = f"""
WITH l AS (SELECT file_name, line_no, replace(regexp_replace(line_text, '\\r$', ''), '"', '') AS t
           FROM landing_lines WHERE starts_with(file_name, 'volumes/')),
s AS (SELECT *, string_split(t, ',') AS p FROM l),
g AS (SELECT *, {_f(1)} AS f1, regexp_replace(regexp_replace({_f(2)}, '^\\[', ''), '\\)$', '') AS f2,
             {_f(3)} AS f3, {_f(4)} AS f4 FROM s),
h AS (SELECT *, string_split(f2, '||') AS w FROM g),
k AS (SELECT *, w[1] AS ws, w[2] AS we FROM h
      WHERE NOT regexp_full_match(t, '\\s*') AND lower(f1) <> 'tollgate_id' AND len(p) = 4 AND len(w) = 2
        AND regexp_full_match(f1, '[0-9]+') AND try_cast(f1 AS INTEGER) IS NOT NULL
        AND f3 IN ('0', '1') AND regexp_full_match(f4, '[0-9]+') AND try_cast(f4 AS BIGINT) >= 1),
v AS (SELECT *, try_strptime(ws, '%Y-%m-%d %H:%M:%S') AS s0, try_strptime(we, '%Y-%m-%d %H:%M:%S') AS e0 FROM k
      WHERE {_strict_time('ws')} AND {_strict_time('we')})
SELECT file_name, line_no, f1::INTEGER AS tollgate_id, f3::INTEGER AS direction, s0 AS window_start, e0 AS window_end,
       CAST(s0 AS DATE) AS window_date, CAST(hour(s0) AS INTEGER) AS window_hour,
       CAST(minute(s0) AS INTEGER) AS window_minute, f4::BIGINT AS volume
FROM v WHERE minute(s0) % 20 = 0 AND second(s0) = 0 AND e0 = s0 + INTERVAL 20 MINUTE
"""


def ingest_weather_files(spark: SparkSession, folder: str, output_dir: str | None = None, csv_dir: str | None = None) -> DataFrame:
    """Typed three-hourly readings from delivered weather files; the sentinel is kept as read."""
    lines = landing.delivered_lines(spark, folder, csv_dir, ["weather"])
    return _ingest(lines, "weather", landing.valid_weather(lines), output_dir, "weather")


def _num(i: int) -> str:
    return f"CASE WHEN regexp_full_match({_f(i)}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN {_f(i)}::DOUBLE END"


INGEST_WEATHER_FILES_SQL = f"""
WITH l AS (SELECT file_name, line_no, replace(regexp_replace(line_text, '\\r$', ''), '"', '') AS t
           FROM landing_lines WHERE starts_with(file_name, 'weather/')),
s AS (SELECT *, string_split(t, ',') AS p FROM l),
g AS (SELECT *, {_f(1)} AS f1, {_f(2)} AS f2 FROM s)
SELECT file_name, line_no, try_strptime(f1, '%Y-%m-%d')::DATE AS obs_date, f2::INTEGER AS obs_hour,
       {_num(3)} AS pressure, {_num(4)} AS sea_pressure, {_num(5)} AS wind_direction, {_num(6)} AS wind_speed,
       {_num(7)} AS temperature, {_num(8)} AS rel_humidity, {_num(9)} AS precipitation
FROM g
WHERE NOT regexp_full_match(t, '\\s*') AND lower(f1) <> 'date' AND len(p) = 9
  AND regexp_full_match(f1, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(f1, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(f2, '[0-9]+') AND try_cast(f2 AS INTEGER) BETWEEN 0 AND 23
"""


def read_feature_files(spark: SparkSession, folder: str, output_dir: str | None = None, csv_dir: str | None = None) -> DataFrame:
    """Rows of every delivered feature file (all parts): eleven plain numbers, label last."""
    lines = landing.delivered_lines(spark, folder, csv_dir, ["features"])
    return _ingest(lines, "features", landing.valid_features(lines), output_dir, "feature_rows")


READ_FEATURE_FILES_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line_text, '\\r$', '') AS t
           FROM landing_lines WHERE starts_with(file_name, 'features/')),
s AS (SELECT *, string_split(t, ',') AS p FROM l)
SELECT * FROM (
  SELECT file_name, line_no, {', '.join(f'{_num(i + 1)} AS {c}' for i, c in enumerate(landing.FEATURE_FILE_COLUMNS))}
  FROM s WHERE NOT regexp_full_match(t, '\\s*') AND len(p) = 11)
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in landing.FEATURE_FILE_COLUMNS)}
"""


def landing_validation_report(spark: SparkSession, folder: str, csv_dir: str | None = None) -> DataFrame:
    """Per delivered file: blank, header, valid, invalid and repeated lines, and the longest line."""
    return landing.validation_report(landing.delivered_lines(spark, folder, csv_dir))


_VALID_KEYS = (
    "SELECT file_name, line_no FROM (" + INGEST_PASS_FILES_SQL + ") UNION ALL "
    "SELECT file_name, line_no FROM (" + INGEST_VOLUME_FILES_SQL + ") UNION ALL "
    "SELECT file_name, line_no FROM (" + INGEST_WEATHER_FILES_SQL + ") UNION ALL "
    "SELECT file_name, line_no FROM (" + READ_FEATURE_FILES_SQL + ")"
)

LANDING_VALIDATION_REPORT_SQL = f"""
WITH valid AS ({_VALID_KEYS}),
c AS (SELECT l.*, split_part(file_name, '/', 1) AS feed, regexp_replace(line_text, '\\r$', '') AS t0,
             (v.line_no IS NOT NULL) AS is_valid
      FROM landing_lines l LEFT JOIN (SELECT DISTINCT * FROM valid) v USING (file_name, line_no)),
d AS (SELECT *,
        CASE WHEN feed = 'passes' THEN replace(regexp_replace(t0, '^' || chr(65279), ''), '"', '')
             WHEN feed IN ('volumes', 'weather') THEN replace(t0, '"', '') ELSE t0 END AS t FROM c),
e AS (SELECT *, regexp_full_match(t, '\\s*') AS is_blank,
        lower(regexp_replace(coalesce(string_split(t, ',')[1], ''), '^\\s+|\\s+$', '', 'g')) AS first_field FROM d),
k AS (SELECT *, CASE WHEN is_blank THEN 'blank'
                     WHEN (feed = 'passes' AND first_field = 'time') OR (feed = 'volumes' AND first_field = 'tollgate_id')
                          OR (feed = 'weather' AND first_field = 'date') THEN 'header'
                     WHEN feed NOT IN ('passes', 'volumes', 'weather', 'features') THEN 'other'
                     WHEN is_valid THEN 'valid' ELSE 'invalid' END AS kind FROM e),
r AS (SELECT file_name, sum(n - 1) AS repeated_lines FROM
        (SELECT file_name, t0, count(*) AS n FROM k WHERE kind IN ('valid', 'invalid', 'other') GROUP BY ALL)
      GROUP BY file_name)
SELECT file_name, any_value(feed) AS feed, count(*)::BIGINT AS lines,
       CASE WHEN any_value(feed) IN ('passes', 'volumes', 'weather', 'features') THEN count(*) FILTER (WHERE kind = 'blank') END::BIGINT AS blank_lines,
       CASE WHEN any_value(feed) IN ('passes', 'volumes', 'weather', 'features') THEN count(*) FILTER (WHERE kind = 'header') END::BIGINT AS header_lines,
       CASE WHEN any_value(feed) IN ('passes', 'volumes', 'weather', 'features') THEN count(*) FILTER (WHERE kind = 'valid') END::BIGINT AS valid_lines,
       CASE WHEN any_value(feed) IN ('passes', 'volumes', 'weather', 'features') THEN count(*) FILTER (WHERE kind = 'invalid') END::BIGINT AS invalid_lines,
       coalesce(any_value(r.repeated_lines), 0)::BIGINT AS repeated_lines,
       max(length(line_text))::INTEGER AS max_line_length
FROM k LEFT JOIN r USING (file_name) GROUP BY file_name
"""


def file_volumes(lines: DataFrame) -> DataFrame:
    """20-minute volumes counted from the valid lines of delivered pass files (repeats count)."""
    v = window_counts(landing.valid_passes(lines))
    return v.select(
        "tollgate_id", "direction", "window_start", "window_end",
        window_label("window_start", "window_end").alias("time_window"), "volume",
    )


def pass_files_volume_job(spark: SparkSession, folder: str, output_dir: str | None = None, csv_dir: str | None = None) -> DataFrame:
    """Delivered pass files to 20-minute volumes, written as a volume file ordered by window, plaza, direction."""
    lines = landing.delivered_lines(spark, folder, csv_dir, ["passes"], numbered=output_dir is not None)
    volumes = file_volumes(lines)
    if output_dir is None:
        return volumes
    write_table(landing.quarantine(landing.parsed(lines, "passes")), f"{output_dir}/quarantine/passes")
    stored = write_table(volumes, f"{output_dir}/volumes")
    write_lines(volume_lines(stored), f"{output_dir}/volume_csv")
    return stored


PASS_FILES_VOLUME_JOB_SQL = f"""
SELECT tollgate_id, direction, window_start, window_start + INTERVAL 20 MINUTE AS window_end,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') || '||' ||
       strftime(window_start + INTERVAL 20 MINUTE, '%Y-%m-%d %H:%M:%S') AS time_window,
       count(*)::BIGINT AS volume
FROM (SELECT tollgate_id, direction, time_bucket(INTERVAL 20 MINUTE, pass_time) AS window_start
      FROM ({INGEST_PASS_FILES_SQL}))
GROUP BY ALL
"""


def file_weather(lines: DataFrame) -> DataFrame:
    """Valid delivered readings in the weather-table layout (no issue time in the files)."""
    w = landing.valid_weather(lines)
    return w.select("obs_date", "obs_hour", F.lit(None).cast("timestamp_ntz").alias("issued_at"), *landing.WEATHER_FILE_MEASURES)


def feature_files_job(spark: SparkSession, folder: str, output_dir: str | None = None, csv_dir: str | None = None) -> DataFrame:
    """Delivered volume and weather files to repaired, joined, scaled and lagged feature rows."""
    lines = landing.delivered_lines(spark, folder, csv_dir, ["volumes", "weather"], numbered=output_dir is not None)
    volumes = landing.valid_volumes(lines).select("tollgate_id", "direction", "window_start", "window_end", "volume")
    features = features_from(volumes, file_weather(lines))
    if output_dir is None:
        return features
    for feed in ("volumes", "weather"):
        write_table(landing.quarantine(landing.parsed(lines, feed)), f"{output_dir}/quarantine/{feed}")
    return write_features(features, output_dir)


def score_feature_files(spark: SparkSession, folder: str, model_id: int = 1, csv_dir: str | None = None) -> DataFrame:
    """Delivered, already scaled feature rows scored by a stored network, with squared error."""
    model = load_model(spark, folder, model_id)
    rows = landing.valid_features(landing.delivered_lines(spark, folder, csv_dir, ["features"]))
    scored = predict_columns(rows, model.spec, model.weights, model.features)
    return scored.select(
        "file_name", "line_no", "volume", "prediction",
        F.pow(F.col("volume") - F.col("prediction"), 2).alias("squared_error"),
    )


def daily_forecast_run(
    spark: SparkSession, folder: str, model_id: int = 1, output_dir: str | None = None, csv_dir: str | None = None
) -> DataFrame:
    """A delivery end to end: ingest, count volumes, build features and forecast each window.

    With ``output_dir`` the run writes the quarantine, the volumes, the
    feature rows and the forecasts there, overwriting an earlier run of the
    same delivery rather than appending to it.
    """
    lines = landing.delivered_lines(spark, folder, csv_dir, ["passes", "weather"], numbered=output_dir is not None)
    model = load_model(spark, folder, model_id)
    volumes = file_volumes(lines).drop("time_window")
    if output_dir is not None:
        for feed in ("passes", "weather"):
            write_table(landing.quarantine(landing.parsed(lines, feed)), f"{output_dir}/quarantine/{feed}")
        volumes = write_table(volumes, f"{output_dir}/volumes")
    else:
        # The counted volumes are small; stored in the checkpoint folder they
        # end the parsing lineage before the join and lags.
        volumes = cut_lineage(volumes)
    rows = features_from(volumes, file_weather(lines), ranges=model.ranges, keep=("window_end", "observed_volume"))
    if output_dir is not None:
        rows = write_table(rows, f"{output_dir}/features")
    scored = predict_columns(rows, model.spec, model.weights, model.features)
    out = forecasts_from(scored, model.volume_range).select(
        "tollgate_id", "direction", "window_start", "window_end", "volume", "forecast"
    )
    if output_dir is not None:
        return write_table(out, f"{output_dir}/forecasts")
    return out


def _read_back(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Lines of a file that a job wrote, as if ``feed`` had delivered it."""
    lines = landing.read_delivered_files(spark, path, path, numbered=False)
    return lines.withColumn("file_name", F.concat(F.lit(f"{feed}/"), "file_name"))


def train_from_files(spark: SparkSession, csv_dir: str, output_dir: str | None = None, steps: int = TRAIN_STEPS) -> DataFrame:
    """From raw pass and weather files to a trained network and its error on both parts of the rows.

    Counts the passes into a volume file, builds the feature file from it and
    the weather files, trains on 80% of its rows and writes the weights and the
    report.  Each step reads the file that the one before it wrote.
    ``mean_half_mse`` is the error of always predicting the mean training label.
    """
    root = output_dir or run_folder(spark, "train_from_files")
    pass_files_volume_job(spark, csv_dir, root, csv_dir)
    volumes = landing.valid_volumes(_read_back(spark, f"{root}/volume_csv", "volumes"))
    lines = landing.delivered_lines(spark, csv_dir, csv_dir, ["weather"])
    write_table(landing.quarantine(landing.parsed(lines, "weather")), f"{root}/quarantine/weather")
    volumes = volumes.select("tollgate_id", "direction", "window_start", "window_end", "volume")
    write_features(features_from(volumes, file_weather(lines)), root)
    rows = landing.valid_features(_read_back(spark, f"{root}/feature_csv", "features")).select(*FEATURES, LABEL)
    split = write_table(assign_split(rows, key=[*FEATURES, LABEL]), f"{root}/split")
    train = split.where("split = 'train'")
    fit = train_network(train, steps=steps)
    weights = fit.weights[group_key(())]
    write_table(weights_frame(spark, fit.spec, weights), f"{root}/weights")
    mean_label = train.agg(F.avg(LABEL)).first()[0]
    report = predict_columns(split, fit.spec, weights, FEATURES).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2)) / 2).alias("half_mse"),
        (F.avg(F.pow(F.col(LABEL) - F.lit(mean_label), 2)) / 2).alias("mean_half_mse"),
    )
    return write_table(report, f"{root}/report")


# Delivered readings in the weather-table layout, and the repair over them.
_FILE_WEATHER_SQL = (
    "SELECT obs_date, obs_hour, CAST(NULL AS TIMESTAMP) AS issued_at, pressure, sea_pressure, wind_direction, "
    "wind_speed, temperature, rel_humidity, precipitation FROM (" + INGEST_WEATHER_FILES_SQL + ")"
)
_FILE_REPAIR_SQL = REPAIR_WIND_DIRECTION_SQL.replace("FROM weather_obs", f"FROM ({_FILE_WEATHER_SQL})")
_FILE_VOLUMES_SQL = (
    "SELECT tollgate_id, direction, window_start, window_end, volume FROM (" + INGEST_VOLUME_FILES_SQL + ")"
)

FEATURE_FILES_JOB_SQL = features_sql(repair_sql=_FILE_REPAIR_SQL, volumes_sql=_FILE_VOLUMES_SQL)

SCORE_FEATURE_FILES_SQL = score_sql(
    1,
    2,
    "logistic",
    features_sql=READ_FEATURE_FILES_SQL,
    output="f.file_name, f.line_no, f.volume, a.x AS prediction, (f.volume - a.x) ^ 2 AS squared_error",
)

_DAILY_VOLUMES_SQL = "SELECT tollgate_id, direction, window_start, window_end, volume FROM (" + PASS_FILES_VOLUME_JOB_SQL + ")"
_VRANGE = "(SELECT max(CASE WHEN column_name = 'volume' THEN {c} END) FROM net_scaling WHERE model_id = 1)"
DAILY_FORECAST_RUN_SQL = (
    "WITH dvol AS (" + _DAILY_VOLUMES_SQL + "), scored AS ("
    + score_sql(1, 2, "logistic", features_sql=model_features_sql(1, repair_sql=_FILE_REPAIR_SQL, volumes_sql=_DAILY_VOLUMES_SQL))
    + f""")
SELECT s.tollgate_id, s.direction, s.window_start, s.window_start + INTERVAL 20 MINUTE AS window_end,
       any_value(v.volume)::BIGINT AS volume,
       avg(s.prediction * ({_VRANGE.format(c="max_value")} - {_VRANGE.format(c="min_value")})
           + {_VRANGE.format(c="min_value")}) AS forecast
FROM scored s JOIN dvol v ON v.tollgate_id = s.tollgate_id AND v.direction = s.direction
 AND v.window_start = s.window_start
GROUP BY s.tollgate_id, s.direction, s.window_start"""
)

"""Volume jobs: counting passes per plaza, direction and window, and reports on the counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollcast.functions.time import add_minutes, window_label
from tollcast.operators.ordering import global_dense_rank, global_row_number
from tollcast.operators.passes import (
    SERIES,
    delivery_delay,
    first_deliveries,
    pass_rule_flags,
    quarantined_passes,
    valid_passes,
    window_counts,
)
from tollcast.operators.profile import approx_quantiles, box_outliers, box_stats
from tollcast.session import cut_lineage
from tollcast.sources.tables import read_passes
from tollcast.sources.writers import write_lines, write_table

VOLUME_COLUMNS = ("tollgate_id", "direction", "window_start", "window_end", "volume")
VOLUME_HEADER = "tollgate_id,time_window,direction,volume"


def volumes_from_passes(passes: DataFrame, minutes: int = 20) -> DataFrame:
    """Valid passes counted per plaza, direction and window (the volume series)."""
    return window_counts(valid_passes(passes.select("pass_time", "tollgate_id", "direction")), minutes=minutes)


def stored_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Window volumes stored in the checkpoint folder, for reports that read them more than once."""
    return cut_lineage(volumes_from_passes(read_passes(spark, folder)))


def volume_lines(volumes: DataFrame) -> DataFrame:
    """The volume file as numbered lines: header first, then rows by window, plaza, direction."""
    dated = volumes.withColumn("_day", F.to_date("window_start"))
    numbered = global_row_number(dated, "_day", ["window_start", "tollgate_id", "direction"], "pos")
    body = numbered.select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.concat_ws(
            ",",
            F.col("tollgate_id").cast("string"),
            window_label("window_start", "window_end"),
            F.col("direction").cast("string"),
            F.col("volume").cast("string"),
        ).alias("line_text"),
    )
    header = volumes.sparkSession.createDataFrame([(1, VOLUME_HEADER)], "line_no bigint, line_text string")
    return header.unionByName(body)


def window_volumes(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Passes per plaza, direction and 20-minute window: the series every forecast starts from.

    Invalid rows (unknown time, plaza below 1, direction other than 0/1) are
    quarantined, not counted; repeated and resent rows each count.  With
    ``output_dir`` the job writes the volume table, the quarantine and the
    volume CSV (header ``tollgate_id,time_window,direction,volume``).
    """
    passes = read_passes(spark, folder)
    volumes = volumes_from_passes(passes)
    if output_dir is None:
        return volumes
    write_table(quarantined_passes(passes), f"{output_dir}/quarantine")
    stored = write_table(volumes, f"{output_dir}/window_volumes")
    write_lines(volume_lines(stored), f"{output_dir}/volume_csv")
    return stored


WINDOW_VOLUMES_SQL = """
SELECT tollgate_id, direction, window_start,
       window_start + INTERVAL 20 MINUTE AS window_end, count(*)::BIGINT AS volume
FROM (SELECT tollgate_id, direction, time_bucket(INTERVAL 20 MINUTE, pass_time) AS window_start
      FROM toll_passes
      WHERE pass_time IS NOT NULL AND tollgate_id >= 1 AND direction IN (0, 1))
GROUP BY ALL
"""


def hourly_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid passes per plaza, direction and clock hour."""
    return volumes_from_passes(read_passes(spark, folder), minutes=60)


HOURLY_VOLUMES_SQL = """
SELECT tollgate_id, direction, window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS volume
FROM (SELECT tollgate_id, direction, date_trunc('hour', pass_time) AS window_start
      FROM toll_passes
      WHERE pass_time IS NOT NULL AND tollgate_id >= 1 AND direction IN (0, 1))
GROUP BY ALL
"""


def deduplicated_window_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Window volumes where a pass delivered more than once counts once, at its first delivery."""
    passes = valid_passes(read_passes(spark, folder))
    return window_counts(first_deliveries(passes))


DEDUPLICATED_WINDOW_VOLUMES_SQL = """
WITH v AS (
  SELECT * FROM toll_passes
  WHERE pass_time IS NOT NULL AND tollgate_id >= 1 AND direction IN (0, 1)),
f AS (
  SELECT pass_id, arg_min(struct_pack(pass_time, tollgate_id, direction),
                          struct_pack(received_at, pass_time, tollgate_id, direction)) AS s
  FROM v GROUP BY pass_id)
SELECT s.tollgate_id AS tollgate_id, s.direction AS direction,
       time_bucket(INTERVAL 20 MINUTE, s.pass_time) AS window_start,
       time_bucket(INTERVAL 20 MINUTE, s.pass_time) + INTERVAL 20 MINUTE AS window_end,
       count(*)::BIGINT AS volume
FROM f GROUP BY ALL
"""


def pass_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each validation rule, per plaza (a null plaza is its own group)."""
    flagged = pass_rule_flags(read_passes(spark, folder).select("pass_time", "tollgate_id", "direction", "received_at"))
    return (
        flagged.select("tollgate_id", F.explode("reasons").alias("reason"))
        .groupBy("tollgate_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


PASS_VALIDATION_REPORT_SQL = """
SELECT tollgate_id, reason, count(*)::BIGINT AS rows FROM (
  SELECT tollgate_id, 'null_pass_time' AS reason FROM toll_passes WHERE pass_time IS NULL
  UNION ALL SELECT tollgate_id, 'bad_tollgate' FROM toll_passes WHERE tollgate_id IS NULL OR tollgate_id < 1
  UNION ALL SELECT tollgate_id, 'bad_direction' FROM toll_passes WHERE direction IS NULL OR direction NOT IN (0, 1)
  UNION ALL SELECT tollgate_id, 'clock_ahead' FROM toll_passes WHERE pass_time > received_at)
GROUP BY ALL
"""



def late_pass_report(spark: SparkSession, folder: str, late_seconds: int = 7200) -> DataFrame:
    """Delivery delay per plaza and day: passes, late passes, clock-ahead rows and the largest delay."""
    passes = read_passes(spark, folder).select("pass_time", "tollgate_id", "received_at")
    d = delivery_delay(passes.filter(F.col("pass_time").isNotNull()))
    return d.groupBy("tollgate_id", F.to_date("pass_time").alias("pass_date")).agg(
        F.count(F.lit(1)).alias("passes"),
        F.count(F.when(F.col("delay") > late_seconds, 1)).alias("late_passes"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative_delays"),
        F.max("delay").alias("max_delay_seconds"),
    )


LATE_PASS_REPORT_SQL = """
SELECT tollgate_id, CAST(pass_time AS DATE) AS pass_date, count(*)::BIGINT AS passes,
       count(*) FILTER (WHERE d > 7200)::BIGINT AS late_passes,
       count(*) FILTER (WHERE d < 0)::BIGINT AS negative_delays,
       max(d)::BIGINT AS max_delay_seconds
FROM (SELECT *, date_diff('second', pass_time, received_at) AS d FROM toll_passes
      WHERE pass_time IS NOT NULL)
GROUP BY ALL
"""


def repeated_pass_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per plaza: rows, distinct rows, exact repeats, distinct pass ids and resent ids.

    Three stacked aggregations, each on a coarser key, so no step holds a
    plaza's raw rows in one place.
    """
    passes = read_passes(spark, folder)
    cols = passes.columns
    per_row = passes.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_row.groupBy("tollgate_id", "pass_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("received_at").alias("arrivals"),
    )
    out = per_id.groupBy("tollgate_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_pass_ids"),
        F.count(F.when(F.col("arrivals") >= 2, 1)).alias("resent_ids"),
    )
    return out.select(
        "tollgate_id",
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        "distinct_pass_ids",
        "resent_ids",
    )


REPEATED_PASS_REPORT_SQL = """
WITH r AS (SELECT tollgate_id, count(*) AS rows FROM toll_passes GROUP BY ALL),
d AS (SELECT tollgate_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM toll_passes) GROUP BY ALL),
i AS (SELECT tollgate_id, count(*) AS distinct_pass_ids,
             count(*) FILTER (WHERE n >= 2) AS resent_ids
      FROM (SELECT tollgate_id, pass_id, count(DISTINCT received_at) AS n FROM toll_passes GROUP BY ALL)
      GROUP BY ALL)
SELECT r.tollgate_id, r.rows::BIGINT AS rows, d.distinct_rows::BIGINT AS distinct_rows,
       (r.rows - d.distinct_rows)::BIGINT AS exact_repeats,
       i.distinct_pass_ids::BIGINT AS distinct_pass_ids, i.resent_ids::BIGINT AS resent_ids
FROM r JOIN d ON r.tollgate_id IS NOT DISTINCT FROM d.tollgate_id
       JOIN i ON r.tollgate_id IS NOT DISTINCT FROM i.tollgate_id
"""


def window_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Window volumes with ``window_index``, the dense rank of window_start over all series."""
    v = stored_volumes(spark, folder).withColumn("_day", F.to_date("window_start"))
    ranked = global_dense_rank(v, "_day", "window_start", "window_index")
    return ranked.select("tollgate_id", "direction", "window_start", "volume", "window_index")


_VOLUMES_CTE = "WITH vol AS (" + WINDOW_VOLUMES_SQL + ")\n"

WINDOW_DENSE_RANK_SQL = _VOLUMES_CTE + """
SELECT tollgate_id, direction, window_start, volume,
       CAST(dense_rank() OVER (ORDER BY window_start) AS INTEGER) AS window_index
FROM vol
"""


def window_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of empty windows inside each series."""
    v = volumes_from_passes(read_passes(spark, folder))
    w = Window.partitionBy(*SERIES).orderBy("window_start")
    gaps = v.select(
        *SERIES,
        F.lag("window_end").over(w).alias("gap_start"),
        F.col("window_start").alias("gap_end"),
    ).filter(F.col("gap_start") < F.col("gap_end"))
    return gaps.withColumn(
        "missing_windows", (F.timestamp_diff("MINUTE", "gap_start", "gap_end") / 20).cast("bigint")
    )


WINDOW_GAP_REPORT_SQL = _VOLUMES_CTE + """
SELECT tollgate_id, direction, gap_start, gap_end,
       (date_diff('minute', gap_start, gap_end) // 20)::BIGINT AS missing_windows
FROM (SELECT tollgate_id, direction,
             lag(window_end) OVER (PARTITION BY tollgate_id, direction ORDER BY window_start) AS gap_start,
             window_start AS gap_end FROM vol)
WHERE gap_start < gap_end
"""


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Windows observed, passes, first and last window and the share of non-empty windows per series."""
    v = volumes_from_passes(read_passes(spark, folder))
    agg = v.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("volume").cast("bigint").alias("passes"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )
    span = F.timestamp_diff("MINUTE", "first_window", "last_window") / 20 + 1
    return agg.withColumn("coverage", F.col("windows") / span)


SERIES_COVERAGE_SQL = _VOLUMES_CTE + """
SELECT tollgate_id, direction, count(*)::BIGINT AS windows, sum(volume)::BIGINT AS passes,
       min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) / (date_diff('minute', min(window_start), max(window_start)) / 20 + 1) AS coverage
FROM vol GROUP BY ALL
"""


def peak_windows_top5(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The busiest windows of each series by competition rank; ties at the cut are all kept."""
    v = volumes_from_passes(read_passes(spark, folder))
    w = Window.partitionBy(*SERIES).orderBy(F.col("volume").desc())
    return (
        v.select(*SERIES, "window_start", "volume", F.rank().over(w).alias("peak_rank"))
        .filter(F.col("peak_rank") <= top)
    )


PEAK_WINDOWS_TOP5_SQL = _VOLUMES_CTE + """
SELECT * FROM (
  SELECT tollgate_id, direction, window_start, volume,
         CAST(rank() OVER (PARTITION BY tollgate_id, direction ORDER BY volume DESC) AS INTEGER) AS peak_rank
  FROM vol) WHERE peak_rank <= 5
"""


def time_slot() -> list[Column]:
    """``day_kind`` and ``slot_minute`` of a window: weekday or weekend, and minutes after midnight."""
    return [
        F.when(F.dayofweek("window_start").isin(1, 7), "weekend").otherwise("weekday").alias("day_kind"),
        (F.hour("window_start") * 60 + F.minute("window_start")).alias("slot_minute"),
    ]


def slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typical volume per series and time of day, weekdays and weekends apart."""
    v = volumes_from_passes(read_passes(spark, folder))
    return v.groupBy(*SERIES, *time_slot()).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("volume").alias("mean_volume"),
        F.max("volume").alias("max_volume"),
    )


SLOT_PROFILE_SQL = _VOLUMES_CTE + """
SELECT tollgate_id, direction,
       CASE WHEN dayofweek(window_start) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
       CAST(hour(window_start) * 60 + minute(window_start) AS INTEGER) AS slot_minute,
       count(*)::BIGINT AS windows, avg(volume) AS mean_volume, max(volume)::BIGINT AS max_volume
FROM vol GROUP BY ALL
"""


def seasonal_naive_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error of forecasting each window with the same window one day earlier, per series."""
    v = stored_volumes(spark, folder)
    prev = v.select(
        *SERIES,
        add_minutes("window_start", 24 * 60).alias("window_start"),
        F.col("volume").alias("forecast"),
    )
    paired = v.join(prev, [*SERIES, "window_start"])
    err = F.abs(F.col("volume") - F.col("forecast"))
    return paired.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(err).alias("mae"),
        F.avg(err / F.col("volume")).alias("mape"),
    )


SEASONAL_NAIVE_ERROR_SQL = _VOLUMES_CTE + """
SELECT a.tollgate_id, a.direction, count(*)::BIGINT AS forecasts,
       avg(abs(a.volume - b.volume)) AS mae, avg(abs(a.volume - b.volume) / a.volume) AS mape
FROM vol a JOIN vol b ON a.tollgate_id = b.tollgate_id AND a.direction = b.direction
     AND b.window_start = a.window_start - INTERVAL 1 DAY
GROUP BY ALL
"""


def volume_file_lines(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The exact text of the volume file, one row per line with its 1-based number."""
    lines = volume_lines(stored_volumes(spark, folder))
    if output_dir is not None:
        write_lines(lines, f"{output_dir}/volume_csv")
    return lines


VOLUME_FILE_LINES_SQL = _VOLUMES_CTE + """
SELECT 1::BIGINT AS line_no, 'tollgate_id,time_window,direction,volume' AS line_text
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY window_start, tollgate_id, direction))::BIGINT,
       concat_ws(',', tollgate_id, strftime(window_start, '%Y-%m-%d %H:%M:%S') || '||' ||
                 strftime(window_end, '%Y-%m-%d %H:%M:%S'), direction, volume)
FROM vol
"""


def volume_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of window volumes per series."""
    v = stored_volumes(spark, folder)
    return box_stats(v, "volume", SERIES)


def _box_sql(source: str, value: str, keys: str) -> str:
    by = f"PARTITION BY {keys}" if keys else ""
    group = f"{keys}, " if keys else ""
    return f"""
q AS (SELECT {group}count({value})::BIGINT AS n,
             quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
             quantile_cont({value}, 0.75) AS q3
      FROM {source} WHERE {value} IS NOT NULL GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
"""


VOLUME_BOX_STATS_SQL = _VOLUMES_CTE + "," + _box_sql("vol", "volume", "tollgate_id, direction") + """
SELECT f.tollgate_id, f.direction, f.n, f.q1, f.median, f.q3,
       min(v.volume) FILTER (WHERE v.volume >= f.lo)::DOUBLE AS lower_whisker,
       max(v.volume) FILTER (WHERE v.volume <= f.hi)::DOUBLE AS upper_whisker,
       count(*) FILTER (WHERE v.volume < f.lo OR v.volume > f.hi)::BIGINT AS outliers
FROM f JOIN vol v ON v.tollgate_id = f.tollgate_id AND v.direction = f.direction
GROUP BY f.tollgate_id, f.direction, f.n, f.q1, f.median, f.q3
"""


def volume_outlier_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose volume lies beyond their series' box-plot whiskers."""
    v = stored_volumes(spark, folder).select(*SERIES, "window_start", "volume")
    return box_outliers(v, "volume", SERIES, box_stats(v, "volume", SERIES)).select(
        *SERIES, "window_start", "volume", "side"
    )


VOLUME_OUTLIER_WINDOWS_SQL = "WITH b AS (" + VOLUME_BOX_STATS_SQL + "), vol AS (" + WINDOW_VOLUMES_SQL + """)
SELECT v.tollgate_id, v.direction, v.window_start, v.volume,
       CASE WHEN v.volume < b.lower_whisker THEN 'low' ELSE 'high' END AS side
FROM vol v JOIN b ON v.tollgate_id = b.tollgate_id AND v.direction = b.direction
WHERE v.volume < b.lower_whisker OR v.volume > b.upper_whisker
"""


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate volume quantiles per series (observed values, rank error far below 1%)."""
    v = volumes_from_passes(read_passes(spark, folder))
    probs = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return approx_quantiles(v, "volume", SERIES, probs)


def approx_delivery_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delivery-delay quantiles per plaza, with exact row count and maximum."""
    passes = read_passes(spark, folder).select("pass_time", "tollgate_id", "received_at")
    d = delivery_delay(passes.filter(F.col("pass_time").isNotNull()))
    agg = d.groupBy("tollgate_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], 10000).alias("_q"),
        F.max("delay").alias("max_delay"),
    )
    return agg.select(
        "tollgate_id",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        "max_delay",
    )

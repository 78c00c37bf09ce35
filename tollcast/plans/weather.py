"""Weather jobs: sentinel repair, its audit and plots, box statistics, conflicts and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.operators.profile import box_outliers, box_stats
from tollcast.operators.weather import (
    date_rank,
    merge_latest,
    repair_both,
    repair_nearest,
    repair_sequential,
    sentinel_runs,
    slot_conflicts,
)
from tollcast.session import read_if_written, run_folder
from tollcast.sources.tables import MEASURES, read_weather
from tollcast.sources.writers import write_table

# Measures drawn as box plots (precipitation is not).
BOX_MEASURES = ("pressure", "sea_pressure", "wind_direction", "wind_speed", "temperature", "rel_humidity")
REPAIRED_COLUMNS = ("obs_date", "obs_hour", "issued_at") + MEASURES


def repair_wind_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with a wind-direction sentinel replaced by the mean of its nearest valid neighbours."""
    return repair_nearest(read_weather(spark, folder)).select(*REPAIRED_COLUMNS)


# Series order shared by the SQL below: date, hour, issue time, wind direction, then other measures.
_ORDER = (
    "obs_date, obs_hour, issued_at, wind_direction NULLS FIRST, pressure NULLS FIRST, sea_pressure NULLS FIRST, "
    "wind_speed NULLS FIRST, temperature NULLS FIRST, rel_humidity NULLS FIRST, precipitation NULLS FIRST"
)

REPAIR_WIND_DIRECTION_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS pos FROM weather_obs),
n AS (SELECT o.*,
        (SELECT v.wind_direction FROM o v WHERE v.pos < o.pos AND v.wind_direction IS NOT NULL
           AND v.wind_direction <> 999017 ORDER BY v.pos DESC LIMIT 1) AS b,
        (SELECT v.wind_direction FROM o v WHERE v.pos > o.pos AND v.wind_direction IS NOT NULL
           AND v.wind_direction <> 999017 ORDER BY v.pos LIMIT 1) AS a
      FROM o)
SELECT obs_date, obs_hour, issued_at, pressure, sea_pressure,
       CASE WHEN wind_direction = 999017 THEN
            CASE WHEN b IS NOT NULL AND a IS NOT NULL THEN (b + a) / 2 ELSE coalesce(b, a) END
            ELSE wind_direction END AS wind_direction,
       wind_speed, temperature, rel_humidity, precipitation
FROM n
"""


def repair_wind_direction_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """Wind direction repaired by the sequential in-place rule, including its results for runs and edges."""
    return repair_sequential(read_weather(spark, folder)).select(*REPAIRED_COLUMNS)


REPAIR_WIND_DIRECTION_SEQUENTIAL_SQL = f"""
WITH RECURSIVE o AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS pos FROM weather_obs),
r AS (
  SELECT pos, CASE WHEN wind_direction = 999017 THEN NULL ELSE wind_direction END AS rep FROM o WHERE pos = 1
  UNION ALL
  SELECT o.pos, CASE WHEN o.wind_direction = 999017 THEN (r.rep + nx.wind_direction) / 2
                     ELSE o.wind_direction END
  FROM r JOIN o ON o.pos = r.pos + 1 LEFT JOIN o nx ON nx.pos = o.pos + 1)
SELECT o.obs_date, o.obs_hour, o.issued_at, o.pressure, o.sea_pressure, r.rep AS wind_direction,
       o.wind_speed, o.temperature, o.rel_humidity, o.precipitation
FROM o JOIN r USING (pos)
"""


def wind_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every sentinel reading with its value under both repair methods."""
    both = repair_both(read_weather(spark, folder))
    return both.filter(F.col("wind_direction") == 999017.0).select(
        "obs_date", "obs_hour", "issued_at", "repaired_nearest", "repaired_sequential"
    )


WIND_REPAIR_AUDIT_SQL = f"""
WITH near AS ({REPAIR_WIND_DIRECTION_SQL.replace("FROM n", "FROM n WHERE wind_direction = 999017", 1)}),
seq AS ({REPAIR_WIND_DIRECTION_SEQUENTIAL_SQL.replace("FROM o JOIN r USING (pos)", "FROM o JOIN r USING (pos) WHERE o.wind_direction = 999017")})
SELECT n.obs_date, n.obs_hour, n.issued_at, n.wind_direction AS repaired_nearest,
       s.wind_direction AS repaired_sequential
FROM (SELECT *, row_number() OVER (ORDER BY obs_date, obs_hour, issued_at, pressure, sea_pressure, wind_speed,
                                             temperature, rel_humidity, precipitation) AS k FROM near) n
JOIN (SELECT *, row_number() OVER (ORDER BY obs_date, obs_hour, issued_at, pressure, sea_pressure, wind_speed,
                                             temperature, rel_humidity, precipitation) AS k FROM seq) s USING (k)
"""


def weather_date_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Average rank of each reading's date (ties share the mean of their positions)."""
    return date_rank(read_weather(spark, folder)).select("obs_date", "obs_hour", "issued_at", "date_rank")


WEATHER_DATE_RANK_SQL = """
SELECT obs_date, obs_hour, issued_at,
       (count(*) OVER (ORDER BY obs_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - (count(*) OVER (PARTITION BY obs_date) - 1) / 2.0)::DOUBLE AS date_rank
FROM weather_obs
"""


def wind_rank_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the wind-direction scatter plots: date rank against raw and repaired direction."""
    w = read_weather(spark, folder).withColumn("wind_direction_raw", F.col("wind_direction"))
    repaired = repair_nearest(w)
    return date_rank(repaired).select(
        "obs_date",
        "obs_hour",
        "issued_at",
        "date_rank",
        "wind_direction_raw",
        F.col("wind_direction").alias("wind_direction_repaired"),
    )


WIND_RANK_SCATTER_SQL = f"""
WITH rep AS (SELECT *, wind_direction AS wind_direction_repaired FROM ({REPAIR_WIND_DIRECTION_SQL.replace(
    "SELECT obs_date, obs_hour, issued_at, pressure, sea_pressure,",
    "SELECT obs_date, obs_hour, issued_at, pressure, sea_pressure, wind_direction AS wind_direction_raw,", 1)}))
SELECT obs_date, obs_hour, issued_at,
       (count(*) OVER (ORDER BY obs_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - (count(*) OVER (PARTITION BY obs_date) - 1) / 2.0)::DOUBLE AS date_rank,
       wind_direction_raw, wind_direction_repaired
FROM rep
"""


def _measure_values(weather: DataFrame, measures=BOX_MEASURES) -> DataFrame:
    return weather.select(
        "obs_date",
        "obs_hour",
        "issued_at",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("mv"),
    ).select("obs_date", "obs_hour", "issued_at", "mv.measure", "mv.value")


def weather_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of six weather measures (sentinels count as values)."""
    return box_stats(_measure_values(read_weather(spark, folder)), "value", ["measure"])


def _weather_box_sql(source: str, measures) -> str:
    unpivot = " UNION ALL ".join(
        f"SELECT '{m}' AS measure, obs_date, obs_hour, issued_at, {m} AS value FROM {source}" for m in measures
    )
    return f"""
mv AS ({unpivot}),
q AS (SELECT measure, count(value)::BIGINT AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM mv WHERE value IS NOT NULL GROUP BY measure),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
b AS (SELECT f.measure, f.n, f.q1, f.median, f.q3,
             min(mv.value) FILTER (WHERE mv.value >= f.lo) AS lower_whisker,
             max(mv.value) FILTER (WHERE mv.value <= f.hi) AS upper_whisker,
             count(*) FILTER (WHERE mv.value < f.lo OR mv.value > f.hi)::BIGINT AS outliers
      FROM f JOIN mv ON mv.measure = f.measure AND mv.value IS NOT NULL
      GROUP BY f.measure, f.n, f.q1, f.median, f.q3)
"""


WEATHER_BOX_STATS_SQL = "WITH " + _weather_box_sql("weather_obs", BOX_MEASURES) + "SELECT * FROM b"


def weather_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings drawn beyond the box-plot whiskers, one row per reading and measure."""
    values = _measure_values(read_weather(spark, folder))
    stats = box_stats(values, "value", ["measure"])
    return box_outliers(values.filter(F.col("value").isNotNull()), "value", ["measure"], stats).select(
        "measure", "obs_date", "obs_hour", "issued_at", "value", "side"
    )


WEATHER_BOX_OUTLIERS_SQL = "WITH " + _weather_box_sql("weather_obs", BOX_MEASURES) + """
SELECT mv.measure, mv.obs_date, mv.obs_hour, mv.issued_at, mv.value,
       CASE WHEN mv.value < b.lower_whisker THEN 'low' ELSE 'high' END AS side
FROM mv JOIN b USING (measure)
WHERE mv.value < b.lower_whisker OR mv.value > b.upper_whisker
"""


def wind_box_after_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of wind direction after the nearest-neighbour sentinel repair."""
    repaired = repair_nearest(read_weather(spark, folder)).select(
        F.lit("wind_direction_repaired").alias("measure"), F.col("wind_direction").alias("value")
    )
    return box_stats(repaired, "value", ["measure"])


WIND_BOX_AFTER_REPAIR_SQL = (
    "WITH rep AS (SELECT obs_date, obs_hour, issued_at, wind_direction AS wind_direction_repaired FROM ("
    + REPAIR_WIND_DIRECTION_SQL
    + ")), "
    + _weather_box_sql("rep", ["wind_direction_repaired"])
    + "SELECT * FROM b"
)


def sentinel_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive sentinel wind readings, with their start, length and whether they touch an edge."""
    return sentinel_runs(read_weather(spark, folder))


SENTINEL_RUN_REPORT_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS pos, count(*) OVER () AS total FROM weather_obs),
g AS (SELECT *, pos - row_number() OVER (ORDER BY pos) AS grp FROM o WHERE wind_direction = 999017)
SELECT arg_min(obs_date, pos) AS start_date, arg_min(obs_hour, pos) AS start_hour,
       arg_min(issued_at, pos) AS start_issued_at, count(*)::INTEGER AS run_length,
       (min(pos) = 1 OR max(pos) = max(total)) AS at_edge
FROM g GROUP BY grp
"""


def weather_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Reading slots delivered more than once, separating plain repeats from corrections."""
    return slot_conflicts(read_weather(spark, folder))


WEATHER_CONFLICTS_SQL = """
SELECT obs_date, obs_hour, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_obs d
                              WHERE d.obs_date = w.obs_date AND d.obs_hour = w.obs_hour))::BIGINT AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT pressure, sea_pressure, wind_direction, wind_speed, temperature,
                                              rel_humidity, precipitation FROM weather_obs d
                              WHERE d.obs_date = w.obs_date AND d.obs_hour = w.obs_hour))::BIGINT AS distinct_values,
       min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at
FROM weather_obs w GROUP BY obs_date, obs_hour HAVING count(*) > 1
"""


def merge_delivery(delivery: DataFrame, table_dir: str) -> DataFrame:
    """Merge delivered readings into the reading table kept in ``table_dir`` and return the table.

    Every merge writes a new version and then marks it as complete, so a merge
    that was stopped leaves the earlier version in force and can be repeated.
    Merging the same readings again, in any order or split, changes nothing.
    """
    spark = delivery.sparkSession
    latest = read_if_written(spark, f"{table_dir}/complete", "version int").agg(F.max("version")).first()[0]
    current = merge_latest(delivery)
    if latest is not None:
        stored = spark.read.parquet(f"{table_dir}/readings/version={latest}")
        current = merge_latest(stored.unionByName(current))
    version = 0 if latest is None else latest + 1
    merged = write_table(current, f"{table_dir}/readings/version={version}")
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(f"{table_dir}/complete")
    return merged


def latest_weather_readings(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """One current reading per date and hour: the latest issued wins; disagreeing ties are conflicts.

    The stored readings are merged into the table in ``table_dir``, a new one by default.
    """
    return merge_delivery(read_weather(spark, folder), table_dir or run_folder(spark, "latest_weather_readings"))


LATEST_WEATHER_READINGS_SQL = """
WITH top AS (SELECT * FROM weather_obs w
             WHERE issued_at = (SELECT max(issued_at) FROM weather_obs x
                                WHERE x.obs_date = w.obs_date AND x.obs_hour = w.obs_hour)),
d AS (SELECT DISTINCT obs_date, obs_hour, issued_at, pressure, sea_pressure, wind_direction, wind_speed,
                      temperature, rel_humidity, precipitation FROM top),
c AS (SELECT obs_date, obs_hour, count(*) > 1 AS conflict FROM d GROUP BY ALL)
SELECT DISTINCT d.obs_date, d.obs_hour, d.issued_at,
       CASE WHEN NOT c.conflict THEN pressure END AS pressure,
       CASE WHEN NOT c.conflict THEN sea_pressure END AS sea_pressure,
       CASE WHEN NOT c.conflict THEN wind_direction END AS wind_direction,
       CASE WHEN NOT c.conflict THEN wind_speed END AS wind_speed,
       CASE WHEN NOT c.conflict THEN temperature END AS temperature,
       CASE WHEN NOT c.conflict THEN rel_humidity END AS rel_humidity,
       CASE WHEN NOT c.conflict THEN precipitation END AS precipitation,
       c.conflict
FROM d JOIN c USING (obs_date, obs_hour)
"""


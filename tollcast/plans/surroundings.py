"""What surrounds a plaza: the weather at its nearest station, rain on its road, traffic that comes from upstream."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollcast.operators.features import SERIES
from tollcast.operators.geo import FARTHEST_KM, located, near_pairs, place_blocks
from tollcast.operators.weather import SENTINEL, merge_latest, weather_order
from tollcast.plans.volumes import WINDOW_VOLUMES_SQL, stored_volumes, time_slot, volumes_from_passes
from tollcast.plans.weather import LATEST_WEATHER_READINGS_SQL
from tollcast.session import cut_lineage
from tollcast.sources.tables import MEASURES, read_passes, read_table, read_weather
from tollcast.sources.writers import write_table

#: A reading holds for its own hour and the next two.
VALID_HOURS = 3
#: Where stations are looked for first, and how much wider each further search is.
FIRST_KM, WIDER = 10.0, 4
#: How many of the nearest stations are asked first, and how many times more in each further search.
FIRST_STATIONS, MORE = 4, 8
NEIGHBOUR_KM = 100.0
LEAD_WINDOWS = 6
SHARED_WINDOWS = 100
#: Plazas that are compared with as many others in one task.
BLOCK_PLAZAS = 256


def _served_hours(readings: DataFrame) -> DataFrame:
    """Each reading once for every hour that it holds for, as ``window_hour``."""
    hours = F.explode(F.sequence(F.col("obs_hour"), F.col("obs_hour") + (VALID_HOURS - 1)))
    return readings.withColumn("window_hour", hours)


def station_weather(observations: DataFrame) -> DataFrame:
    """The reading that counts for each station, date and hour.

    Bad wind directions take the mean of the nearest good ones of the same
    station, whose readings are bounded by the calendar.  Of several readings
    for an hour the latest hour counts, then the latest issue; a measure in
    which readings still tie but differ is null.
    """
    series = Window.partitionBy("station_id").orderBy("obs_date", *weather_order())
    good = F.when(F.col("wind_direction") != SENTINEL, F.col("wind_direction"))
    before = F.last(good, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(good, ignorenulls=True).over(series.rowsBetween(1, Window.unboundedFollowing))
    mean = (F.coalesce(before, after) + F.coalesce(after, before)) / 2
    repaired = F.when(F.col("wind_direction") == SENTINEL, mean).otherwise(F.col("wind_direction"))
    issue = ["station_id", "obs_date", "obs_hour", "issued_at"]
    same = lambda m: F.when((F.count(m) == F.count("*")) & (F.min(m) == F.max(m)), F.min(m)).alias(m)
    readings = observations.withColumn("wind_direction", repaired).groupBy(*issue).agg(*map(same, MEASURES))
    latest = F.max(F.struct("obs_hour", "issued_at", *MEASURES)).alias("reading")
    return _served_hours(readings).groupBy("station_id", F.col("obs_date").alias("window_date"), "window_hour").agg(latest)


def nearest_station_weather(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Each window volume with the reading of the nearest station that reported at the time.

    The few nearest stations within a small circle are asked first.  Hours for
    which all of these were silent are looked up again among more stations of a
    wider circle, up to all of the earth.  So the work follows the number of
    windows, however many stations lie around a plaza.
    """
    volumes = stored_volumes(spark, folder)
    hour = [F.to_date("window_start").alias("window_date"), F.hour("window_start").alias("window_hour")]
    wanted = volumes.select(F.col("tollgate_id").cast("bigint").alias("id"), *hour).distinct()
    plazas = read_table(spark, folder, "plaza_sites").withColumnRenamed("tollgate_id", "id")
    stations = read_table(spark, folder, "weather_stations").withColumnRenamed("station_id", "id")
    weather = cut_lineage(station_weather(read_table(spark, folder, "station_obs")))
    placed = stations.where(located()).select(F.col("id").alias("station_id"))
    reported_hours = weather.join(placed, "station_id", "left_semi").select("window_date", "window_hour").distinct()
    wanted = wanted.join(reported_hours, ["window_date", "window_hour"], "left_semi")

    key, km, most, found = ["id", "window_date", "window_hour"], FIRST_KM, FIRST_STATIONS, []
    by_distance = Window.partitionBy("id").orderBy("distance_km", "station_id")
    while True:
        pairs = near_pairs(plazas.join(wanted.select("id").distinct(), "id"), stations, km).withColumnRenamed("other_id", "station_id")
        if km < FARTHEST_KM:
            pairs = pairs.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= most).drop("place")
        reported = wanted.join(pairs, "id").join(weather, ["station_id", "window_date", "window_hour"])
        nearest = cut_lineage(reported.groupBy(*key).agg(F.min(F.struct("distance_km", "station_id", "reading")).alias("nearest")))
        found.append(nearest)
        wanted = cut_lineage(wanted.join(nearest, key, "left_anti"))
        if km >= FARTHEST_KM or wanted.isEmpty():
            break
        km, most = min(km * WIDER, FARTHEST_KM), most * MORE
    known = found[0]
    for more in found[1:]:
        known = known.unionByName(more)
    joined = volumes.select("*", F.col("tollgate_id").cast("bigint").alias("id"), *hour).join(known, key)
    out = joined.select(
        *SERIES, "window_start", "window_end", "volume", "nearest.station_id", "nearest.distance_km", "nearest.reading.*"
    )
    return out if output_dir is None else write_table(out, f"{output_dir}/nearest_station_weather")


def rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How much traffic each plaza and direction loses or gains in rain, against dry windows of the same time of day."""
    rain = (
        _served_hours(merge_latest(read_weather(spark, folder)))
        .groupBy(F.col("obs_date").alias("window_date"), "window_hour")
        .agg(F.max_by("precipitation", "obs_hour").alias("rain"))
        .where("rain >= 0 and not isnan(rain)")
    )
    hour = [F.to_date("window_start").alias("window_date"), F.hour("window_start").alias("window_hour")]
    windows = volumes_from_passes(read_passes(spark, folder)).select(*SERIES, "volume", *time_slot(), *hour)
    wet, dry = F.col("rain") > 0, F.col("rain") == 0
    slots = windows.join(rain, ["window_date", "window_hour"]).groupBy(*SERIES, "day_kind", "slot_minute").agg(
        F.count_if(wet).alias("wet_windows"),
        F.sum(F.when(wet, F.col("volume"))).alias("wet_volume"),
        F.avg(F.when(dry, F.col("volume"))).alias("usual"),
    )
    totals = slots.where("wet_windows > 0 and usual is not null").groupBy(*SERIES).agg(
        F.sum("wet_windows").alias("wet_windows"),
        F.sum("wet_volume").alias("wet_volume"),
        F.sum(F.col("wet_windows") * F.col("usual")).alias("usual_volume"),
    )
    return totals.withColumn("change", F.col("wet_volume") / F.col("usual_volume") - 1)


def _on_windows(series: pd.DataFrame, windows: np.ndarray, later: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A line for each series with its excess ``later`` windows before each of ``windows``, and whether it has one."""
    values, known = np.zeros((len(series), len(windows))), np.zeros((len(series), len(windows)))
    for line, (numbers, excess) in enumerate(zip(series["windows"], series["excess"], strict=True)):
        at = np.searchsorted(windows, numbers + later)
        here = at < len(windows)
        here[here] = windows[at[here]] == numbers[here] + later
        values[line, at[here]], known[line, at[here]] = excess[here], 1.0
    return values, known


def _correlations(a: np.ndarray, in_a: np.ndarray, b: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared windows of each line of ``a`` with each of ``b``, and their correlation there; NaN if a side does not vary."""
    n, sum_a, sum_b = in_a @ in_b.T, a @ in_b.T, in_a @ b.T
    square_a, square_b = (a * a) @ in_b.T, in_a @ (b * b).T
    spread_a, spread_b = n * square_a - sum_a**2, n * square_b - sum_b**2
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (n * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b)
    # Sums are too coarse for a series that hardly varies: these pairs are taken one by one.
    flat = (spread_a <= 1e-6 * n * square_a) | (spread_b <= 1e-6 * n * square_b)
    for i, j in np.argwhere(flat & (n >= SHARED_WINDOWS)):
        both = (in_a[i] * in_b[j]) > 0
        x, y = a[i, both], b[j, both]
        r[i, j] = np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
    return n, r


def _best_leaders(series: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
    """For each follower of a block the leader and lead with the largest correlation, among the leaders of another block."""
    columns = [*SERIES, *(f"leader_{name}" for name in SERIES), "k", "distance_km", "shared_windows", "r"]
    follows, leads = (series[series["leads"] == side].sort_values(list(SERIES), ignore_index=True) for side in (False, True))
    if follows.empty or leads.empty or near.empty:
        return pd.DataFrame(columns=columns)
    distance = near.pivot(index="tollgate_id", columns="leader_tollgate_id", values="distance_km")
    distance = distance.reindex(index=follows["tollgate_id"], columns=leads["tollgate_id"]).to_numpy(dtype=float)
    windows = np.unique(np.concatenate(follows["windows"].to_list()))
    excess, known = _on_windows(follows, windows)
    best = np.full(len(follows), -np.inf)
    found = np.zeros((4, len(follows)))  # leader, k, shared windows, r
    lines = np.arange(len(follows))
    for k in range(1, LEAD_WINDOWS + 1):
        n, r = _correlations(excess, known, *_on_windows(leads, windows, k))
        rounded = np.where((n >= SHARED_WINDOWS) & ~np.isnan(r) & ~np.isnan(distance), np.round(r, 6), -np.inf)
        leader = rounded.argmax(axis=1)  # the first of equals, and so the smallest
        better = rounded[lines, leader] > best
        best[better] = rounded[lines, leader][better]
        found[:, better] = np.array([leader, np.full(len(lines), k), n[lines, leader], r[lines, leader]])[:, better]
    has = np.isfinite(best)
    leader = found[0].astype(int)
    parts = [follows[name] for name in SERIES] + [leads[name].to_numpy()[leader] for name in SERIES]
    parts += [found[1].astype(int), distance[lines, leader], found[2].astype(int), found[3]]
    return pd.DataFrame(dict(zip(columns, parts, strict=True)))[has]


def upstream_plazas(spark: SparkSession, folder: str) -> DataFrame:
    """For each plaza and direction the nearby one whose traffic runs ahead of it most closely.

    What is compared is the excess over the usual volume of the time of day.
    Only plazas at most ``NEIGHBOUR_KM`` apart are paired, by their place.
    Plazas are dealt into blocks of neighbours, and each pair of blocks is
    compared by matrix products in one task.  A series is bounded by the
    calendar, so it travels once for each block near it, not for each plaza.
    """
    volumes = stored_volumes(spark, folder).select(*SERIES, "window_start", "volume", *time_slot())
    usual = volumes.groupBy(*SERIES, "day_kind", "slot_minute").agg(F.avg("volume").alias("usual"))
    number = F.unix_date(F.to_date("window_start")) * 72 + F.hour("window_start") * 3 + F.floor(F.minute("window_start") / 20)
    excess = volumes.join(usual, [*SERIES, "day_kind", "slot_minute"]).select(
        *SERIES, F.struct(number.cast("int").alias("window"), (F.col("volume") - F.col("usual")).alias("excess")).alias("e")
    )
    sites = read_table(spark, folder, "plaza_sites").withColumnRenamed("tollgate_id", "id")
    blocks = cut_lineage(place_blocks(sites, NEIGHBOUR_KM, BLOCK_PLAZAS))
    series = excess.groupBy(*SERIES).agg(F.sort_array(F.collect_list("e")).alias("e")).join(blocks, F.col("tollgate_id") == F.col("id"))
    series = cut_lineage(series.select(*SERIES, "block", F.col("e.window").alias("windows"), F.col("e.excess").alias("excess")))
    near = near_pairs(sites, sites, NEIGHBOUR_KM).where("id <> other_id")
    near = near.join(blocks.withColumnRenamed("block", "follower_block"), "id").join(
        blocks.select(F.col("id").alias("other_id"), F.col("block").alias("leader_block")), "other_id"
    )
    pair = ["follower_block", "leader_block"]
    near = cut_lineage(near.select(
        *pair, F.col("id").cast("int").alias("tollgate_id"), F.col("other_id").cast("int").alias("leader_tollgate_id"), "distance_km"
    ))
    met = near.select(*(F.col(side).alias(side) for side in pair)).distinct()
    sides = [
        series.withColumnRenamed("block", side).join(met, side).select(*pair, F.lit(side == "leader_block").alias("leads"), *SERIES, "windows", "excess")
        for side in pair
    ]
    best = sides[0].union(sides[1]).groupBy(*pair).cogroup(near.groupBy(*pair)).applyInPandas(
        _best_leaders,
        "tollgate_id int, direction int, leader_tollgate_id int, leader_direction int, k int, distance_km double, shared_windows long, r double",
    )
    order = F.struct((-F.round("r", 6)).alias("_r"), "k", "leader_tollgate_id", "leader_direction", "distance_km", "shared_windows", "r")
    return best.groupBy(*SERIES).agg(F.min(order).alias("best")).select(
        *SERIES, "best.leader_tollgate_id", "best.leader_direction", (F.col("best.k") * 20).alias("lead_minutes"),
        "best.distance_km", "best.shared_windows", "best.r",
    )


_KM = """round(2 * 6371 * asin(sqrt(least(1, pow(sin((radians({b}.latitude) - radians({a}.latitude)) / 2), 2)
  + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
  * pow(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2)))), 3)"""
_LOCATED = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
_SLOT = """CASE WHEN dayofweek(window_start) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
  hour(window_start) * 60 + minute(window_start) AS slot_minute"""
_SAME = ", ".join(f"CASE WHEN count({m}) = count(*) AND min({m}) = max({m}) THEN min({m}) END AS {m}" for m in MEASURES)
_SIDE = "lag(CASE WHEN wind_direction <> 999017 THEN wind_direction END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY {0})"
_UP = "obs_date, obs_hour, issued_at, wind_direction NULLS FIRST, copy"
_DOWN = "obs_date DESC, obs_hour DESC, issued_at DESC, wind_direction DESC NULLS LAST, copy DESC"

NEAREST_STATION_WEATHER_SQL = f"""
WITH vol AS ({WINDOW_VOLUMES_SQL}),
numbered AS (SELECT *, row_number() OVER () AS copy FROM station_obs),
sides AS (SELECT *, {_SIDE.format(_UP)} AS b, {_SIDE.format(_DOWN)} AS a FROM numbered),
fixed AS (SELECT * REPLACE (CASE WHEN wind_direction = 999017 THEN (coalesce(b, a) + coalesce(a, b)) / 2
                                 ELSE wind_direction END AS wind_direction) FROM sides),
readings AS (SELECT station_id, obs_date, obs_hour, issued_at, {_SAME} FROM fixed GROUP BY ALL),
d AS (SELECT p.tollgate_id, s.station_id, {_KM.format(a="p", b="s")} AS distance_km
      FROM (SELECT * FROM plaza_sites WHERE {_LOCATED}) p, (SELECT * FROM weather_stations WHERE {_LOCATED}) s)
SELECT v.tollgate_id, v.direction, v.window_start, v.window_end, v.volume, d.station_id, d.distance_km,
       r.obs_hour, r.issued_at, {", ".join("r." + m for m in MEASURES)}
FROM vol v JOIN d USING (tollgate_id)
JOIN readings r ON r.station_id = d.station_id AND r.obs_date = CAST(v.window_start AS DATE)
 AND hour(v.window_start) - r.obs_hour BETWEEN 0 AND 2
QUALIFY row_number() OVER (PARTITION BY v.tollgate_id, v.direction, v.window_start
                           ORDER BY d.distance_km, d.station_id, r.obs_hour DESC, r.issued_at DESC) = 1
"""

RAIN_EFFECT_SQL = f"""
WITH vol AS (SELECT *, {_SLOT} FROM ({WINDOW_VOLUMES_SQL})), latest AS ({LATEST_WEATHER_READINGS_SQL}),
w AS (SELECT v.*, l.precipitation AS rain FROM vol v JOIN latest l
      ON l.obs_date = CAST(v.window_start AS DATE) AND hour(v.window_start) - l.obs_hour BETWEEN 0 AND 2
      QUALIFY row_number() OVER (PARTITION BY tollgate_id, direction, window_start ORDER BY l.obs_hour DESC) = 1),
dry AS (SELECT tollgate_id, direction, day_kind, slot_minute, avg(volume) AS usual FROM w WHERE rain = 0 GROUP BY ALL)
SELECT tollgate_id, direction, count(*) AS wet_windows, sum(volume)::BIGINT AS wet_volume, sum(usual) AS usual_volume,
       sum(volume) / sum(usual) - 1 AS change
FROM w JOIN dry USING (tollgate_id, direction, day_kind, slot_minute) WHERE rain > 0 AND NOT isnan(rain)
GROUP BY tollgate_id, direction
"""

UPSTREAM_PLAZAS_SQL = f"""
WITH vol AS (SELECT *, {_SLOT} FROM ({WINDOW_VOLUMES_SQL})),
e AS (SELECT tollgate_id, direction, window_start,
             volume - avg(volume) OVER (PARTITION BY tollgate_id, direction, day_kind, slot_minute) AS excess FROM vol),
p AS (SELECT a.tollgate_id, b.tollgate_id AS leader, {_KM.format(a="a", b="b")} AS distance_km
      FROM (SELECT * FROM plaza_sites WHERE {_LOCATED}) a, (SELECT * FROM plaza_sites WHERE {_LOCATED}) b
      WHERE a.tollgate_id <> b.tollgate_id),
c AS (SELECT f.tollgate_id, f.direction, l.tollgate_id AS leader_tollgate_id, l.direction AS leader_direction, k,
             any_value(p.distance_km) AS distance_km, count(*) AS shared_windows,
             CASE WHEN max(f.excess) > min(f.excess) AND max(l.excess) > min(l.excess) THEN corr(f.excess, l.excess) END AS r
      FROM e f JOIN p ON p.tollgate_id = f.tollgate_id AND p.distance_km <= 100 CROSS JOIN range(1, 7) t(k)
      JOIN e l ON l.tollgate_id = p.leader AND l.window_start = f.window_start - k * INTERVAL 20 MINUTE GROUP BY ALL)
SELECT tollgate_id, direction, leader_tollgate_id, leader_direction, CAST(20 * k AS INTEGER) AS lead_minutes,
       distance_km, shared_windows, r
FROM c WHERE shared_windows >= 100 AND r IS NOT NULL AND NOT isnan(r)
QUALIFY row_number() OVER (PARTITION BY tollgate_id, direction
                           ORDER BY round(r, 6) DESC, k, leader_tollgate_id, leader_direction) = 1
"""

"""Feature operators: the weather interval join, min-max scaling, lags and the feature table.

The join is an equi-join: each reading is expanded to the clock hours it serves
(its own hour and the next ``valid_hours - 1``), so Spark can hash both sides on
(date, hour) instead of evaluating a range condition.  Lags run per series, or
per series and time-of-day slot; lags that run across series are rebuilt from
per-series lags plus a one-row-per-series summary, so the plan never collapses
to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.sources.tables import MEASURES

SERIES = ("tollgate_id", "direction")
# Columns scaled to [0, 1] with ranges fitted on training data, label first.
SCALED = (
    "volume",
    "precipitation",
    "pressure",
    "sea_pressure",
    "rel_humidity",
    "wind_direction",
    "wind_speed",
    "temperature",
)
# Model inputs, in input order; the label is the scaled volume.
FEATURES = (
    "tollgate_id",
    "precipitation",
    "pressure",
    "sea_pressure",
    "rel_humidity",
    "wind_direction",
    "wind_speed",
    "temperature",
    "prev_volume",
    "prev_day_volume",
)
LABEL = "volume"
FEATURE_TABLE = ("tollgate_id", "direction", "window_start", "obs_hour") + FEATURES[1:] + (LABEL,)
JOINED = (
    "tollgate_id",
    "direction",
    "window_start",
    "window_end",
    "volume",
    "window_date",
    "window_hour",
    "window_minute",
    "obs_hour",
    "issued_at",
) + MEASURES


def reading_ties() -> list[Column]:
    """Order of rows that share a window and a reading slot: issue time, the measures, then the copy.

    ``reading_seq`` numbers the readings of a day, so exact repeated readings
    take the same order in every lag instead of an arbitrary one.
    """
    return [
        F.col("issued_at").asc_nulls_first(),
        *[F.col(m).asc_nulls_first() for m in MEASURES],
        F.col("reading_seq").asc(),
    ]


def number_readings(weather: DataFrame) -> DataFrame:
    """Add ``reading_seq``: 1-based place of each reading within its day."""
    day = Window.partitionBy("obs_date").orderBy(
        F.col("obs_hour").asc(), *[c for c in reading_ties()[:-1]]
    )
    return weather.withColumn("reading_seq", F.row_number().over(day))


def join_weather(volumes: DataFrame, weather: DataFrame, valid_hours: int = 3) -> DataFrame:
    """Pair each window with every reading of the same date whose hours cover the window's hour.

    Windows without a reading are dropped, a window covered by k readings
    appears k times, and nothing matches across midnight.
    """
    served = number_readings(weather).withColumn(
        "window_hour", F.explode(F.sequence(F.col("obs_hour"), F.col("obs_hour") + (valid_hours - 1)))
    ).withColumnRenamed("obs_date", "window_date")
    vol = volumes.select(
        *[c for c in ("tollgate_id", "direction", "window_start", "window_end", "volume")],
        F.to_date("window_start").alias("window_date"),
        F.hour("window_start").alias("window_hour"),
        F.minute("window_start").alias("window_minute"),
    )
    return vol.join(served, ["window_date", "window_hour"]).select(*JOINED, "reading_seq")


def readings_per_window(volumes: DataFrame, weather: DataFrame, valid_hours: int = 3) -> DataFrame:
    """Add ``readings`` = number of readings covering each window (0 when none)."""
    served = (
        weather.select(
            F.col("obs_date").alias("window_date"),
            F.explode(F.sequence(F.col("obs_hour"), F.col("obs_hour") + (valid_hours - 1))).alias("window_hour"),
        )
        .groupBy("window_date", "window_hour")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    vol = volumes.withColumn("window_date", F.to_date("window_start")).withColumn("window_hour", F.hour("window_start"))
    return (
        vol.join(served, ["window_date", "window_hour"], "left")
        .withColumn("readings", F.coalesce(F.col("readings"), F.lit(0)).cast("bigint"))
        .drop("window_date", "window_hour")
    )


def fit_ranges(df: DataFrame, cols: Sequence[str] = SCALED) -> DataFrame:
    """Long table ``column_name, min_value, max_value, present`` over ``df``, nulls and NaN ignored."""
    aggs = []
    for c in cols:
        x = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.count(x).alias(f"{c}__n")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"),
                 F.col(f"{c}__max").alias("max_value"), F.col(f"{c}__n").alias("present"))
        for c in cols
    ]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def scale(df: DataFrame, ranges: DataFrame, cols: Sequence[str] = SCALED) -> DataFrame:
    """Min-max scale ``cols`` with a long range table; max = min maps to 0.0, null stays null.

    The range table is pivoted to one row and broadcast, so scaling is a map
    over ``df`` with no shuffle.
    """
    wide = ranges.agg(
        *[F.first(F.when(F.col("column_name") == c, F.col("min_value")), ignorenulls=True).alias(f"_{c}_lo") for c in cols],
        *[F.first(F.when(F.col("column_name") == c, F.col("max_value")), ignorenulls=True).alias(f"_{c}_hi") for c in cols],
    )
    out = df.crossJoin(F.broadcast(wide))
    for c in cols:
        lo, hi = F.col(f"_{c}_lo"), F.col(f"_{c}_hi")
        x = F.col(c).cast("double")
        out = out.withColumn(c, F.when(hi == lo, F.when(x.isNotNull(), F.lit(0.0))).otherwise((x - lo) / (hi - lo)))
    return out.drop(*[f"_{c}_lo" for c in cols], *[f"_{c}_hi" for c in cols])


def lag_within(df: DataFrame, value: str, partition: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """``name`` = ``value`` of the preceding row within ``partition``; null for the first row."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.lag(value).over(w))


def lag_across_series(
    df: DataFrame,
    value: str,
    group: Sequence[str],
    series: Sequence[str],
    order: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Lag over the single order (group | *series, *order), crossing from one series to the next.

    Each series is lagged on its own; its first row then takes the last value
    of the previous series in the same group from a table with one row per
    series.  Only the very first series of each group starts with null.
    """
    part = [*group, *series]
    w = Window.partitionBy(*part).orderBy(*order)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lagged = (
        df.withColumn(name, F.lag(value).over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
        .withColumn("_last_value", F.last(value).over(w_all))
    )
    ends = lagged.filter("_first").select(*part, "_last_value")
    prev_series = Window.partitionBy(*group).orderBy(*series)
    carry = ends.select(*part, F.lag("_last_value").over(prev_series).alias("_carry"))
    return (
        lagged.join(carry, part)
        .withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(name)))
        .drop("_first", "_last_value", "_carry")
    )


def previous_window_order() -> list[Column | str]:
    return ["window_start", F.col("obs_hour").asc(), *reading_ties()]


def previous_day_order() -> list[Column | str]:
    return ["window_date", F.col("obs_hour").asc(), *reading_ties()]


def add_lags(joined: DataFrame, value: str = "volume", scope: str = "series") -> DataFrame:
    """Add ``prev_volume`` and ``prev_day_volume``.

    ``scope="series"`` lags within each plaza and direction, before any row is
    dropped.  ``scope="global"`` reproduces lags that run across series in
    (tollgate_id, direction) order, dropping incomplete rows between the two
    lags (the cross-series feature layout).
    """
    slot = ["window_hour", "window_minute"]
    if scope == "series":
        out = lag_within(joined, value, SERIES, previous_window_order(), "prev_volume")
        return lag_within(out, value, [*SERIES, *slot], previous_day_order(), "prev_day_volume")
    if scope == "global":
        out = lag_across_series(joined, value, [], SERIES, previous_window_order(), "prev_volume")
        out = out.na.drop("any", subset=[c for c in out.columns])
        out = lag_across_series(out, value, slot, SERIES, previous_day_order(), "prev_day_volume")
        return out
    raise ValueError(f"unknown lag scope {scope!r}")


def feature_rows(scaled_joined: DataFrame, scope: str = "series", keep: Sequence[str] = ()) -> DataFrame:
    """Lagged, complete feature rows in the feature-table column order, plus ``keep`` columns."""
    lagged = add_lags(scaled_joined, "volume", scope)
    out = lagged.select(*FEATURE_TABLE, *keep)
    return out.na.drop("any", subset=list(FEATURE_TABLE))

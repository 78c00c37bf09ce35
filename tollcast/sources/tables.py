"""Reading the stored parquet tables.

Each table lives at ``<folder>/<name>.parquet``.  Column pruning and filters are
left to Catalyst, so a job that needs three columns of ``toll_passes`` reads
only those three from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PASS_COLUMNS = (
    "pass_id",
    "pass_time",
    "tollgate_id",
    "direction",
    "vehicle_model",
    "has_etc",
    "vehicle_type",
    "received_at",
)

MEASURES = (
    "pressure",
    "sea_pressure",
    "wind_direction",
    "wind_speed",
    "temperature",
    "rel_humidity",
    "precipitation",
)

WEATHER_COLUMNS = ("obs_date", "obs_hour", "issued_at") + MEASURES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_passes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "toll_passes")


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather readings with the columns in a fixed order."""
    return read_table(spark, folder, "weather_obs").select(*WEATHER_COLUMNS)

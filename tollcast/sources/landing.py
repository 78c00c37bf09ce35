"""Delivered CSV files, held as numbered raw lines: parsing, validation and quarantine.

A delivery is a table of ``file_name, line_no, line_text``; the text before the
first ``/`` of a file name is its feed (``passes``, ``volumes``, ``weather`` or
``features``).  Every line is classified as blank, header, valid or invalid by
its feed's rules, entirely with column expressions, so parsing scales with the
number of lines and never needs the files on one machine.  Invalid lines are
kept with a reason so a delivery can be sent back.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollcast.functions.numeric import ascii_int, plain_decimal
from tollcast.functions.time import add_minutes, parse_date_strict, parse_time_strict
from tollcast.session import cut_lineage, stored
from tollcast.sources.tables import MEASURES, read_table

#: File blocks whose line offsets are sent to every task; more are joined by a shuffle.
MOST_BROADCAST_BLOCKS = 500_000
LINE_SCHEMA = "file_name string, line_no int, line_text string"
FEEDS = ("passes", "volumes", "weather", "features")
# Field order of headerless feature files: ten inputs, then the scaled label.
FEATURE_FILE_COLUMNS = (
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
    "volume",
)
# Field order of weather files after the date and hour.
WEATHER_FILE_MEASURES = MEASURES

# Grammar of a valid line per feed (after the feed's cleaning), as anchored patterns.
# Each field may be padded with white space; capture groups hold the typed fields.
_SP = r"\s*"
_TIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"
_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
_NUM = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
PASS_LINE = rf"^{_SP}{_TIME}{_SP},{_SP}([0-9]+){_SP},{_SP}([01]){_SP}(?:,(?s:.*))?$"
VOLUME_LINE = rf"^{_SP}([0-9]+){_SP},{_SP}\[?{_TIME}\|\|{_TIME}\)?{_SP},{_SP}([01]){_SP},{_SP}([0-9]+){_SP}$"
WEATHER_LINE = rf"^{_SP}{_DATE}{_SP},{_SP}([0-9]+){_SP}(?:,[^,]*){{7}}$"
FEATURE_LINE = rf"^{_SP}{_NUM}{_SP}" + rf",{_SP}{_NUM}{_SP}" * 10 + "$"


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered lines table (``landing_lines``) with an explicit string schema."""
    return read_table(spark, folder, "landing_lines").select(
        F.col("file_name").cast("string"), F.col("line_no").cast("int"), F.col("line_text").cast("string")
    )


def read_delivered_files(spark: SparkSession, paths: str | list[str], base: str | None = None, numbered: bool = True) -> DataFrame:
    """Raw delivered text files as the lines table ``file_name, line_no, line_text``.

    Lines are split on ``\\n`` only, so a trailing carriage return stays in the
    text for the parsers to handle; Spark's text reader drops a UTF-8
    byte-order mark at the start of a file.  ``base`` is removed from the front
    of each file path to form ``file_name``.

    No line ever moves to another task.  To number the lines, each task stores
    those that it reads with their position, and a small table with one row per
    file block says what to add to it.  Without ``numbered`` the files are read
    in place and ``line_no`` is null.
    """
    path = F.col("_metadata.file_path")
    if base is not None:
        store = "[a-z][a-z0-9+.-]*:(//[^/]*)?"
        prefix = re.escape(re.sub(f"^{store}", "", base).rstrip("/"))
        path = F.regexp_replace(path, f"^({store})?{prefix}/", "")
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    lines = text.select(path.alias("file_name"), F.col("value").alias("line_text"), F.col("_metadata.file_block_start").alias("_block"))
    if not numbered:
        return lines.select("file_name", F.lit(None).cast("int").alias("line_no"), "line_text")
    # Positions are only comparable within one reading of the files, so this one is kept.
    kept = stored(lines.withColumn("_position", F.monotonically_increasing_id()), "delivered-lines")
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = kept.groupBy("file_name", "_block").agg(F.count("*").alias("n"), F.min("_position").alias("first"))
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    shifts = stored(blocks.select("file_name", "_block", (before + 1 - F.col("first")).alias("_shift")), "delivered-blocks")
    if shifts.count() <= MOST_BROADCAST_BLOCKS:
        shifts = F.broadcast(shifts)
    line_no = (F.col("_position") + F.col("_shift")).cast("int").alias("line_no")
    return kept.join(shifts, ["file_name", "_block"]).select("file_name", line_no, "line_text")


def delivered_lines(
    spark: SparkSession, folder: str, csv_dir: str | None = None, feeds: Sequence[str] = (), numbered: bool = True
) -> DataFrame:
    """Delivered lines of ``feeds`` (all by default), from the raw files under ``csv_dir`` or else from the table in ``folder``.

    Raw files lie in one subfolder per feed, and only those of ``feeds`` are listed and read.
    """
    if csv_dir is not None:
        paths = [f"{csv_dir.rstrip('/')}/{feed}" for feed in feeds] or csv_dir
        return read_delivered_files(spark, paths, csv_dir, numbered)
    lines = read_landing(spark, folder)
    return lines.where(feed_of().isin(*feeds)) if feeds else lines


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def _is_blank(c: Column) -> Column:
    return c.rlike(r"^\s*$")


def feed_of(file_name="file_name") -> Column:
    return F.substring_index(F.col(file_name), "/", 1)


def _fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def _field(i: int) -> Column:
    return F.col(f"_f{i}")


def _split(df: DataFrame, text: Column, n: int) -> DataFrame:
    """Add ``_t`` (cleaned text), ``_f`` (its comma fields) and ``_f1`` .. ``_fn`` (trimmed fields).

    The fields are their own columns so that every rule reads a column
    instead of repeating the split and trim inside one large expression.
    """
    df = df.withColumn("_t", text).withColumn("_f", _fields(F.col("_t")))
    return df.withColumns({f"_f{i}": _trim(F.try_element_at(F.col("_f"), F.lit(i))) for i in range(1, n + 1)})


def _drop_work(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def _classify(reasons: list[tuple[Column, str]]) -> Column:
    """The first failing rule's name, or null when every rule holds."""
    out = None
    for failed, name in reasons:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def _groups(df: DataFrame, pattern: str, n: int) -> DataFrame:
    """Add ``_m`` (the line matches ``pattern``) and ``_g1`` .. ``_gn`` (its capture groups)."""
    df = df.withColumn("_m", F.col("_t").rlike(pattern))
    return df.withColumns({f"_g{i}": F.regexp_extract(F.col("_t"), pattern, i) for i in range(1, n + 1)})


def _finish(df: DataFrame, outputs: dict[str, Column], reason: Column, header_word: str | None) -> DataFrame:
    """Add ``kind`` (blank, header, valid or invalid), the typed ``outputs`` and ``reason``.

    ``_valid`` must already be a column.  Every stage is its own column, so a
    filter on ``kind`` that Spark pushes down to the scan stays small, and the
    per-field rules behind ``reason`` are evaluated only for the quarantine.
    """
    kind = F.when(_is_blank(F.col("_t")), "blank")
    if header_word is not None:
        kind = kind.when(F.col("_t").rlike(rf"^\s*(?i:{header_word})\s*(,|$)"), "header")
    kind = kind.when(F.col("_valid"), "valid").otherwise("invalid")
    df = df.withColumn("kind", kind)
    # A line matching its feed's pattern is neither blank nor a header, so the
    # typed fields depend on the pattern checks alone.
    df = df.withColumns({name: F.when(F.col("_valid"), expr) for name, expr in outputs.items()})
    fallback = F.coalesce(reason, F.lit("malformed"))
    return _drop_work(df.withColumn("reason", F.when(F.col("kind") == "invalid", fallback)))


def pass_lines(lines: DataFrame) -> DataFrame:
    """Classify pass-file lines: ``kind`` blank/header/valid/invalid, ``reason``, parsed fields."""
    text = F.regexp_replace(F.regexp_replace(_strip_cr(F.col("line_text")), "^\ufeff", ""), '"', "")
    df = _groups(_split(lines, text, 3), PASS_LINE, 3)
    df = df.withColumns({"_time": parse_time_strict("_g1"), "_gate": ascii_int("_g2")})
    df = df.withColumn("_valid", F.col("_m") & F.col("_time").isNotNull() & F.coalesce(F.col("_gate") >= 1, F.lit(False)))
    reason = _classify(
        [
            (F.size("_f") < 3, "too_few_fields"),
            (parse_time_strict(_field(1)).isNull(), "bad_time"),
            (F.coalesce(ascii_int(_field(2)) < 1, F.lit(True)), "bad_tollgate"),
            (~_field(3).isin("0", "1"), "bad_direction"),
        ],
    )
    outputs = {"pass_time": F.col("_time"), "tollgate_id": F.col("_gate"), "direction": F.col("_g3").cast("int")}
    return _finish(df, outputs, reason, "time")


def volume_lines(lines: DataFrame) -> DataFrame:
    """Classify volume-file lines in either window-label layout."""
    text = F.regexp_replace(_strip_cr(F.col("line_text")), '"', "")
    df = _groups(_split(lines, text, 4), VOLUME_LINE, 5)
    df = df.withColumns(
        {
            "_gate": ascii_int("_g1"),
            "_start": parse_time_strict("_g2"),
            "_end": parse_time_strict("_g3"),
            "_volume": ascii_int("_g5", "bigint"),
        }
    )
    start = F.col("_start")
    aligned = (F.minute(start) % 20 == 0) & (F.second(start) == 0) & (F.col("_end") == add_minutes(start, 20))
    df = df.withColumn(
        "_valid",
        F.col("_m")
        & F.col("_gate").isNotNull()
        & F.coalesce(aligned, F.lit(False))
        & F.coalesce(F.col("_volume") >= 1, F.lit(False)),
    )
    label = F.regexp_replace(F.regexp_replace(_field(2), r"^\[", ""), r"\)$", "")
    reason = _classify(
        [
            (F.size("_f") != 4, "field_count"),
            (ascii_int(_field(1)).isNull(), "bad_tollgate"),
            (~label.rlike(rf"^{_TIME}\|\|{_TIME}$"), "bad_window"),
            (~_field(3).isin("0", "1"), "bad_direction"),
            (F.coalesce(ascii_int(_field(4), "bigint") < 1, F.lit(True)), "bad_volume"),
        ],
    )
    outputs = {
        "tollgate_id": F.col("_gate"),
        "direction": F.col("_g4").cast("int"),
        "window_start": start,
        "window_end": F.col("_end"),
        "window_date": F.to_date(start),
        "window_hour": F.hour(start),
        "window_minute": F.minute(start),
        "volume": F.col("_volume"),
    }
    return _finish(df, outputs, F.coalesce(reason, F.lit("bad_window")), "tollgate_id")


def weather_lines(lines: DataFrame) -> DataFrame:
    """Classify weather-file lines; unreadable measures become null without rejecting the line."""
    text = F.regexp_replace(_strip_cr(F.col("line_text")), '"', "")
    df = _groups(_split(lines, text, 9), WEATHER_LINE, 2)
    df = df.withColumns({"_date": parse_date_strict("_g1"), "_hour": ascii_int("_g2")})
    df = df.withColumn(
        "_valid", F.col("_m") & F.col("_date").isNotNull() & F.coalesce(F.col("_hour").between(0, 23), F.lit(False))
    )
    reason = _classify(
        [
            (F.size("_f") != 9, "field_count"),
            (parse_date_strict(_field(1)).isNull(), "bad_date"),
            (~F.coalesce(ascii_int(_field(2)).between(0, 23), F.lit(False)), "bad_hour"),
        ],
    )
    outputs = {
        "obs_date": F.col("_date"),
        "obs_hour": F.col("_hour"),
        **{m: plain_decimal(_field(i + 3)) for i, m in enumerate(WEATHER_FILE_MEASURES)},
    }
    return _finish(df, outputs, reason, "date")


def feature_lines(lines: DataFrame) -> DataFrame:
    """Classify headerless feature-file lines: exactly eleven plain numbers, else invalid."""
    text = _strip_cr(F.col("line_text"))
    df = _groups(_split(lines, text, 11), FEATURE_LINE, 11)
    df = df.withColumn("_valid", F.col("_m"))
    reason = F.when(F.size("_f") != 11, "field_count").otherwise("bad_number")
    outputs = {c: F.col(f"_g{i + 1}").cast("double") for i, c in enumerate(FEATURE_FILE_COLUMNS)}
    return _finish(df, outputs, reason, None)


CLASSIFIERS = {"passes": pass_lines, "volumes": volume_lines, "weather": weather_lines, "features": feature_lines}


def of_feed(lines: DataFrame, feed: str) -> DataFrame:
    return lines.filter(F.col("file_name").startswith(f"{feed}/"))


def parsed(lines: DataFrame, feed: str) -> DataFrame:
    return CLASSIFIERS[feed](of_feed(lines, feed))


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid lines with their text and the first rule they break."""
    return classified.filter(F.col("kind") == "invalid").select("file_name", "line_no", "line_text", "reason")


def valid_passes(lines: DataFrame) -> DataFrame:
    return parsed(lines, "passes").filter(F.col("kind") == "valid").select(
        "file_name", "line_no", "pass_time", "tollgate_id", "direction"
    )


def valid_volumes(lines: DataFrame) -> DataFrame:
    return parsed(lines, "volumes").filter(F.col("kind") == "valid").select(
        "file_name", "line_no", "tollgate_id", "direction", "window_start", "window_end",
        "window_date", "window_hour", "window_minute", "volume",
    )


def valid_weather(lines: DataFrame) -> DataFrame:
    return parsed(lines, "weather").filter(F.col("kind") == "valid").select(
        "file_name", "line_no", "obs_date", "obs_hour", *WEATHER_FILE_MEASURES
    )


def valid_features(lines: DataFrame) -> DataFrame:
    return parsed(lines, "features").filter(F.col("kind") == "valid").select(
        "file_name", "line_no", *FEATURE_FILE_COLUMNS
    )


def validation_report(lines: DataFrame) -> DataFrame:
    """Per file: blank, header, valid, invalid and repeated lines, and the longest line.

    Each feed is classified by its own rules; lines of other feeds get null
    counts.  A repeated line is a non-blank, non-header line whose text (without
    a trailing carriage return) already occurred earlier in the same file.
    """
    kinds = None
    for feed, fn in CLASSIFIERS.items():
        part = fn(of_feed(lines, feed)).select("file_name", "line_no", "line_text", "kind")
        kinds = part if kinds is None else kinds.unionByName(part)
    other = lines.filter(~feed_of().isin(*FEEDS)).select(
        "file_name", "line_no", "line_text",
        F.when(_is_blank(_strip_cr(F.col("line_text"))), "blank").otherwise("other").alias("kind"),
    )
    kinds = kinds.unionByName(other).withColumn("feed", feed_of())
    content = F.col("kind").isin("valid", "invalid", "other")
    # Two hashes with different seeds stand for a text, so long lines are not shuffled.
    text = _strip_cr(F.col("line_text"))
    known_by = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    per_text = (
        kinds.select("file_name", "feed", "kind", known_by.alias("_text"), F.length("line_text").alias("_len"))
        .groupBy("file_name", "feed", "_text", "kind")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_len").alias("_len"))
    )
    per_text = cut_lineage(per_text.withColumn("_content", content))
    # A text is classified the same way wherever it occurs, so repeats are
    # counted per (file, text) among content lines.
    repeats = (
        per_text.filter("_content")
        .groupBy("file_name", "_text")
        .agg((F.sum("_n") - 1).alias("_rep"))
        .groupBy("file_name")
        .agg(F.sum("_rep").alias("repeated_lines"))
    )
    known = F.col("feed").isin(*FEEDS)

    def count_kind(k):
        return F.when(known, F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("_n"))), F.lit(0))).cast("bigint")

    per_file = per_text.groupBy("file_name", "feed").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        count_kind("blank").alias("blank_lines"),
        count_kind("header").alias("header_lines"),
        count_kind("valid").alias("valid_lines"),
        count_kind("invalid").alias("invalid_lines"),
        F.max("_len").cast("int").alias("max_line_length"),
    )
    return per_file.join(repeats, "file_name", "left").select(
        "file_name", "feed", "lines", "blank_lines", "header_lines", "valid_lines", "invalid_lines",
        F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("bigint").alias("repeated_lines"),
        "max_line_length",
    )

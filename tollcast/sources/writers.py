"""Sinks: tables, CSV files and ordered text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Overwrite a parquet table at ``path`` and return the frame read back.

    Overwriting makes a rerun replace its output instead of appending twice;
    reading back cuts the lineage of everything that follows.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def plain_decimal(name: str) -> Column:
    """A double as text without an exponent, digit for digit: ``5.0E-4`` becomes ``0.0005`` and ``5.0E13`` ``50000000000000``."""
    text = F.col(name).cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    exponent = part(4).try_cast("int")
    whole = exponent + 1
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    fraction = F.when(F.length(digits) > whole, F.concat(F.lit("."), F.substr(digits, whole + 1))).otherwise("")
    large = F.concat(F.rpad(digits, whole, "0"), fraction)
    return F.when(text.contains("E"), F.concat(part(1), F.when(exponent < 0, small).otherwise(large))).otherwise(text)


def write_csv(df: DataFrame, path: str, header: bool) -> None:
    """Plain CSV: no quotes, no escapes, decimals written out at full precision."""
    (
        df.select(*(plain_decimal(c).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes))
        .write.mode("overwrite")
        .option("header", str(header).lower())
        .option("quoteAll", "false")
        .option("quote", "")
        .option("escape", "")
        .csv(path)
    )


def write_lines(lines: DataFrame, path: str, order_col: str = "line_no", text_col: str = "line_text") -> None:
    """Write numbered lines as text files whose name order is the line order.

    The lines are range-partitioned on ``order_col`` and sorted within each part,
    so reading ``part-00000``, ``part-00001``, ... in turn gives the lines in
    order without funnelling the file through one task.
    """
    (
        lines.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .select(F.col(text_col).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )

"""What the text operators share: words, naming a value in an expression, stored intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.session import run_folder, stored

#: The characters between words: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, UPPER.lower())


def held_out(doc_id: str, parts: int, part: int = 0) -> Column:
    """Whether a document falls in ``part`` of ``parts`` by its id and stays out of fitting; a null id is an empty text."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts == part


def bucketed(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """``df`` stored in the shared checkpoint folder by buckets of ``key``.

    Joins and groups by ``key`` then read it where it lies instead of shuffling it.
    """
    spark, name = df.sparkSession, f"{purpose}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", run_folder(spark, purpose)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"drop table {name}")  # leaves the catalog clean; the files stay
    return table


def shielded(docs: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``used`` renamed out of the way, and the columns that undo it."""
    names = {c: c if c in used else f"given_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items()))
    return renamed, [F.col(name).alias(c) for c, name in names.items()]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most_bytes`` in each; no row is split."""
    for batch in batches:
        start, size = 0, 0
        for row, value in enumerate(batch.column(column)):
            size += len(value.as_buffer()) if value.is_valid else 0
            if size >= most_bytes:
                yield batch.slice(start, row + 1 - start)
                start, size = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def put_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with the column ``name`` replaced, or added last."""
    columns = {field.name: batch.column(i) for i, field in enumerate(batch.schema)}
    return pa.RecordBatch.from_pydict(columns | {name: values})

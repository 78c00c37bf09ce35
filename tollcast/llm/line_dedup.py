"""Dropping lines that repeat across many documents.

The lines seen so far live in levelled sorted runs: tables of line hashes with
the number of documents that hold them, bucketed and sorted by hash.  A batch of
documents first merge-anti-joins the runs to leave out lines already known to be
frequent, then adds its own counts as a new run.  When a level is full its runs
are compacted into one run of the next level.  All runs share their bucketing,
so merging them never shuffles what was stored before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm.common import BLANKS, let, lower_ascii, shielded, stored
from tollcast.session import run_folder
from tollcast.sources.tables import read_table

#: A line found in this many documents is dropped from all of them.
MIN_DOCUMENTS = 10
MIN_LINE_CHARS = 1
#: Batches that a whole table is dealt into, and runs that fill a level.
BATCHES = 4
RUNS_PER_LEVEL = 3


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space at either end, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Levelled sorted runs of ``(line, documents)``: how many documents hold each line hash."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark = spark
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, counts: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = counts.repartition(self.buckets, "line").sortWithinPartitions("line").write
        writer.bucketBy(self.buckets, "line").sortBy("line").option("path", run_folder(self.spark, "line-run")).saveAsTable(name)
        run = self.spark.table(name)
        self.spark.sql(f"drop table {name}")  # leaves the catalog clean; the run's files stay
        return run

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            other = run.withColumnRenamed("documents", "more")
            total = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            merged = merged.join(other, "line", "full").select("line", total.alias("documents"))
        return merged

    def frequent(self) -> DataFrame:
        """Line hashes found in ``min_documents`` documents or more."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs).where(F.col("documents") >= self.min_documents).select("line")

    def add(self, lines: DataFrame) -> None:
        """Count a batch of lines: one row of ``line`` for each document that holds it."""
        # Counted first, so that a very common line is one row of the joins.
        counts = lines.groupBy("line").agg(F.count("*").alias("documents"))
        for run in (run for level in self.levels for run in level):
            counts = counts.join(run.where(F.col("documents") >= self.min_documents), "line", "left_anti")
        self.levels[0].append(self._write(counts))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.runs_per_level:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merge(runs)))
                runs.clear()


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_LINE_CHARS,
    batches: int = BATCHES,
) -> DataFrame:
    """``docs`` with every line gone from ``text`` that ``min_documents`` documents hold.

    Adds ``n_lines`` (before dropping) and ``n_dropped``.  Lines are compared by
    ``line_key``; keys shorter than ``min_chars`` characters always stay.  Kept
    lines stay as they are, joined by newlines.  A null text counts as one empty
    line and becomes an empty text.  Each row is a document of its own, also if
    another repeats it.  All other columns stay, whatever their names;
    ``n_lines`` and ``n_dropped`` are replaced if there.  Very long texts are
    cut like any others, whole within their task.
    """
    spark = docs.sparkSession
    given = docs.drop("n_lines", "n_dropped")
    docs, columns = shielded(given, ("text",))
    text = F.coalesce("text", F.lit(""))
    keys = F.transform(_lines(F.col("text")), line_key)
    hashes = F.transform(keys, lambda k: F.when(F.char_length(k) >= min_chars, F.xxhash64(k)))
    # A document is known by two hashes of its text, so equal texts share their positions.
    identity = [F.xxhash64(text).alias("text_hash"), F.hash(text, F.lit(1)).alias("text_check")]
    lines = stored(
        docs.select(*identity, hashes.alias("lines"))
        .withColumn("batch", F.pmod("text_hash", F.lit(batches)).cast("int"))
        .select("batch", "text_hash", "text_check", "lines"),
        "lines",
    )
    runs = LineRuns(spark, min_documents)
    for batch in range(batches):
        held = F.explode(F.array_compact(F.array_distinct("lines"))).alias("line")
        runs.add(lines.where(F.col("batch") == batch).select(held))
    places = lines.select("text_hash", "text_check", F.posexplode("lines").alias("pos", "line")).where("line is not null")
    dropped = (
        places.join(runs.frequent(), "line", "left_semi")
        .groupBy("text_hash", "text_check")
        .agg(F.sort_array(F.collect_set("pos")).alias("gone"))
    )
    found = docs.select("*", *identity).join(dropped, ["text_hash", "text_check"], "left")
    kept = found.select(*_kept(docs, F.coalesce("gone", F.array().cast("array<int>"))))
    others = [column for name, column in zip(given.columns, columns) if name != "text"]
    return kept.select(*others, "text", "n_lines", "n_dropped")


def _kept(docs: DataFrame, gone: Column) -> list[Column]:
    """The columns of ``docs`` with the lines at the sorted positions ``gone`` cut out of the text."""

    def cut(both: Column) -> Column:
        lines, holes = both["lines"], both["gone"]
        edges = F.concat(F.array(F.lit(-1)), holes, F.array(F.size(lines)))
        return let(
            F.struct(lines.alias("lines"), edges.alias("edges")),
            lambda x: F.flatten(
                F.transform(
                    F.slice(x["edges"], 2, F.size(x["edges"]) - 1),
                    lambda end, i: F.slice(x["lines"], x["edges"][i] + 2, end - x["edges"][i] - 1),
                )
            ),
        )

    kept = F.array_join(let(F.struct(_lines(F.col("text")).alias("lines"), gone.alias("gone")), cut), "\n")
    new = {
        "text": F.when(F.size(gone) == 0, F.coalesce("text", F.lit(""))).otherwise(kept),
        "n_lines": F.size(_lines(F.col("text"))).cast("long"),
        "n_dropped": F.size(gone).cast("long"),
    }
    others = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    return [*others, *(column.alias(name) for name, column in new.items())]


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

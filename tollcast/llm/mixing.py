"""Mixing document sources to target word counts.

Entropy balancing picks, for each source, the document rates closest to one
(by relative entropy) whose words add up to the source's target.  The solution
tilts the rates exponentially by document length, ``exp(tilt * size)``, cut at
the most copies allowed.  The tilts solve a convex dual, found for all sources
at once by Newton steps, each one aggregation over Spark.  Rates depend on
source and length only, so the steps run over counts of equal lengths, not over
documents.  The rates are then rounded into whole copies, from the longest
documents to the shortest, so that each rounding error is made up by shorter
documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollcast.llm.common import shielded, stored, words
from tollcast.sources.tables import read_table

#: Weights of the sources in code point order, repeating; and the most copies of a document.
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Newton stops when every source's words are this close to its target, as a share of it.
TOLERANCE = 1e-6
MOST_STEPS = 60
_MOST_EXPONENT = 50.0


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size``, the words of ``text`` (null: 0), and ``lot``, which orders equally long documents."""
    lot = F.xxhash64("doc_id", "text")
    return docs.withColumns({"size": F.size(words(F.col("text"))).cast("long"), "lot": lot})


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``(source, size, n)``.

    The sources share all words by weight.  No target exceeds ``most_copies``
    times its source; what is above goes to the others by weight.  The table has
    one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    ceiling = (most_copies * F.col("source_size")).alias("ceiling")
    weight = F.array(*map(F.lit, weights))[place % len(weights)].alias("weight")
    sources = stored(totals.select("source", "source_size", ceiling, weight), "mix-sources")
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * F.lit(level) >= F.col("ceiling")
        row = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(capped, F.col("ceiling")).otherwise(0)).alias("given"),
            F.sum(F.when(capped, 0).otherwise(F.col("weight"))).alias("weight"),
            F.count(F.when(capped, 1)).alias("full"),
        ).first()
        if not row.words or not row.weight or row.full == full:
            break
        level, full = (row.words - row.given) / row.weight, row.full
    target = F.least(F.col("weight") * F.lit(level), "ceiling").cast("double")
    return stored(sources.select("source", "source_size", target.alias("target")), "mix-targets")


def fit_tilts(sizes: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``targets`` with the ``tilt`` and mean length ``scale`` that make the rates' words meet each target.

    Newton steps that leave the interval known to hold the solution are
    replaced by halving it.
    """
    limits = sizes.where("size > 0").groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("scale"))
    tilts = targets.join(limits, targets.source.eqNullSafe(limits.source)).select(targets["*"], "scale")
    widest = F.col("scale") * _MOST_EXPONENT  # tilts even a document of one word to its limit
    start = {"tilt": F.lit(0.0), "low": -widest, "high": widest, "miss": F.lit(1.0)}
    tilts = stored(tilts.withColumns(start), "mix-tilts")
    for _ in range(MOST_STEPS):
        rows = _joined(sizes, tilts)
        rate, length = _rate(most_copies), F.col("size") / F.col("scale")
        mass = F.col("n") * F.col("size") * rate
        slope = F.sum(F.when(rate < most_copies, mass * length).otherwise(0.0))
        sums = rows.groupBy("source", *tilts.columns[1:]).agg((F.sum(mass) - F.first("target")).alias("over"), slope.alias("slope"))
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.col("over") / F.nullif("slope", F.lit(0.0))
        inside = (newton > low) & (newton < high)
        miss = F.abs("over") / F.greatest("target", F.lit(1.0))
        step = F.when(miss <= TOLERANCE, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2)
        new = {"tilt": step, "low": low, "high": high, "miss": miss}
        tilts = stored(sums.withColumns(new).select(*tilts.columns), "mix-tilts")
        if not tilts.where((F.col("miss") > TOLERANCE) & (F.col("high") - F.col("low") > 1e-9)).head(1):
            break
    return tilts.select("source", "source_size", "target", "scale", "tilt")


def _rate(most_copies: int) -> Column:
    """Expected copies of a document of length ``size``."""
    return F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(_MOST_EXPONENT))), F.lit(float(most_copies)))


def _joined(sizes: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    other = per_source.withColumnRenamed("source", "_source")
    return sizes.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _round_copies(most_copies: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Whole copies of all documents of each length of one source."""
        rows = rows.sort_values("size", ascending=False, ignore_index=True)
        copies, owed = np.zeros(len(rows), dtype=np.int64), 0.0
        for i, (size, n, rate) in enumerate(zip(rows["size"], rows["n"], rows["rate"], strict=True)):
            owed += size * n * rate
            copies[i] = min(max(round(owed / size), 0), most_copies * n)
            owed -= size * copies[i]
        return rows.assign(copies=copies)[["source", "size", "n", "source_size", "target", "copies"]]

    return run


def recipe(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often to take the documents of each ``source`` and ``size``.

    Every document is taken ``each`` times, and once more if its ``lot`` is not
    above ``last_lot``.  ``sized`` needs the columns of ``with_size``.
    """
    sizes = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-sizes")
    targets = source_targets(sizes, weights, most_copies)
    rates = _joined(sizes.where("size > 0"), fit_tilts(sizes, targets, most_copies)).withColumn("rate", _rate(most_copies))
    rates = rates.select("source", "size", "n", "source_size", "target", "rate")
    schema = "source string, size long, n long, source_size long, target double, copies long"
    # One row per length, so a group is as large as the longest document and not as its source.
    rounded = stored(rates.groupBy("source").applyInPandas(_round_copies(most_copies), schema), "mix-copies")
    plan = rounded.select("*", F.expr("copies div n").alias("each"), F.expr("copies % n").alias("extra")).drop("copies", "n")
    last = _last_lots(sized, plan.where("extra > 0").select("source", "size", "extra"))
    same = plan.source.eqNullSafe(last._source) & (plan["size"] == last._size)
    return stored(plan.join(last, same, "left").drop("_source", "_size", "extra"), "mix-recipe")


def _last_lots(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``extra``-th smallest ``lot`` of each source and length.

    Lots are numbered within slots of their leading bits and the slots' counts
    give the offsets, so thousands of equal documents spread over many tasks.
    """
    rows = _joined_by_length(sized.select("source", "size", "lot"), wanted).withColumn("slot", F.shiftright("lot", 56))
    rows = rows.select("source", "size", "slot", "lot", "extra")
    group = ["source", "size", "slot"]
    before = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy(*group, "extra").agg(F.count("*").alias("n"))
    slots = slots.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # Only the slot in which the wanted lot lies is numbered.
    slots = slots.where("extra > before and extra <= before + n").select(*group, "before")
    slots = slots.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("slot").alias("_slot"), "before")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("slot") == F.col("_slot"))
    number = F.row_number().over(Window.partitionBy(*group).orderBy("lot")) + F.col("before")
    found = rows.join(slots, same).withColumn("number", number).where("number = extra")
    return found.select("_source", "_size", F.col("lot").alias("last_lot"))


def _joined_by_length(rows: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    other = plan.withColumnsRenamed({"source": "_source", "size": "_size"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    return rows.join(other, same, how).drop("_source", "_size")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to rows of ``with_size``; the plan is a ``recipe``."""
    copies = F.col("each") + F.when(F.col("lot") <= F.col("last_lot"), 1).otherwise(0)
    found = _joined_by_length(sized, plan, "left").withColumn("copies", F.coalesce(copies, F.lit(0)).cast("long"))
    return found.drop("each", "last_lot")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as it is taken.

    Null sources are a source of their own, the last.  Texts without words add
    nothing to any target and are left out.  Equal rows are taken equally often.
    Reruns over the same rows take the same documents.
    """
    renamed, columns = shielded(docs, ("doc_id", "text", "source"))
    sized = with_size(renamed)
    taken = with_copies(sized, recipe(sized.select("source", "size", "lot"), weights, most_copies)).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside the size and target of its source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = stored(with_size(docs).drop("text"), "mix-documents")
    plan = recipe(sized)
    totals = plan.groupBy("source").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    totals = _joined(sized, totals, "left").fillna(0, ["source_size", "target"])  # a source without words has no plan
    mixed = with_copies(totals, plan.drop("source_size", "target"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")

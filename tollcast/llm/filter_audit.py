"""How document filters overlap: what each one removes in every order of applying them.

Every document becomes a mask with one bit for each filter that it fails, and
documents with the same mask are counted together.  A mask cell is then folded
across all orders of the filters: for each step of each order it says how many
of its documents stay, go there, or had gone before.  The cells of a part are
merged by summing these structs element by element.  So texts are read once,
and the orders are worked out on at most 32 cells for each part.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm.common import UPPER, let, stored, words
from tollcast.sources.tables import read_table

#: Too few words, few distinct words, many capitals, symbols, a copy of an earlier document.
FILTERS = "ABCDE"
COPY = FILTERS.index("E")
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "#$%&*|"

ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _text_mask(text: Column, n_words: Column, n_distinct: Column) -> Column:
    """The filters that a text fails by itself, one bit each."""
    without = lambda characters: F.char_length(F.translate(text, characters, ""))
    failed = (
        n_words < MIN_WORDS,
        100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        100 * (F.char_length(text) - without(UPPER)) > MAX_CAPITAL_PERCENT * F.char_length(text),
        without(SYMBOLS) < F.char_length(text),
    )
    return sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failed)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask`` and the documents behind them: ``n``, ``good`` and ``toxic``.

    A part is a source; null counts as the empty string.  Of equal texts, the
    document of smallest ``doc_id`` passes the copy filter and all others fail,
    wherever they stand; of repeated rows, one passes.  A null id comes first.
    Documents without a label are neither good nor toxic, and a document with
    several labels is what any of them says.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = let(words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    judged = docs.withColumn("_words", sizes).select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("same"),
        _text_mask(text, F.col("_words.n"), F.col("_words.distinct")).alias("mask"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cell = ["part", "mask", "good", "toxic"]
    rows = stored(judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]), "filter-masks")
    # The first of each text is told by a minimum, so a text with very many copies is never gathered in one task.
    first = rows.groupBy("same").agg(F.min(F.struct("doc_id", *cell)).alias("first")).select("first.*")
    counts = rows.groupBy(*cell).agg(F.count("*").alias("n"))
    firsts = first.groupBy(*cell).agg(F.count("*").alias("n"))
    copies = F.col("mask") + (1 << COPY)
    signed = counts.withColumn("mask", copies).unionByName(firsts).unionByName(firsts.withColumns({"mask": copies, "n": -F.col("n")}))
    return (
        signed.groupBy("part", "mask")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
        .where("n > 0")
    )


def _step(cell: Column, seen: Column, bit: Column) -> Column:
    """What one filter does to a cell when the filters in ``seen`` ran before it."""
    fails = cell["mask"].bitwiseAND(bit) != 0
    gone = cell["mask"].bitwiseAND(seen) != 0
    weights = (
        ~gone & ~fails,
        fails & ~gone,
        fails & gone,
        cell["mask"] == bit,
    )
    counted = [F.when(holds, cell["n"]).otherwise(F.lit(0)) for holds in weights]
    lost = [F.when(fails & ~gone, cell[mark]).otherwise(F.lit(0)) for mark in ("good", "toxic")]
    return F.struct(*(value.cast("long").alias(name) for name, value in zip(COUNTS, counted + lost)))


def _folded(cell: Column, orders: Column) -> Column:
    """One struct of counts for each step of each order, in one array."""

    def along(order: Column) -> Column:
        return F.transform(
            order, lambda bit, k: _step(cell, F.aggregate(F.slice(order, 1, k), F.lit(0), lambda seen, b: seen.bitwiseOR(b)), bit)
        )

    return F.flatten(F.transform(orders, along))


def _add(a: Column, b: Column) -> Column:
    return F.struct(*((a[name] + b[name]).alias(name) for name in COUNTS))


def interactions(cells: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from rows of ``mask_cells``.

    ``kept`` documents remain after the step, ``removed`` go in it, ``redundant``
    fail its filter but went before, ``unique_fails`` fail no other filter.
    ``shapley`` is what the filter removes in all orders together.  Parts have
    all their rows, also where every count is zero; no cells give no rows.
    """
    # The orders are one constant that Spark sends to every task with the plan.
    orders = F.array(*(F.array(*(F.lit(1 << FILTERS.index(f)) for f in order)) for order in ORDERS))
    names = F.array(*map(F.lit, ORDERS))
    steps = len(FILTERS)
    nothing = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(name) for name in COUNTS)), steps * len(ORDERS))
    merged = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    summed = merged.select(
        "part",
        orders.alias("orders"),
        F.aggregate("cells", nothing, lambda total, cell: F.zip_with(total, _folded(cell, orders), _add)).alias("counts"),
    )
    removed_by = lambda bit: F.aggregate(
        F.zip_with("counts", F.flatten("orders"), lambda c, b: F.when(b == bit, c["removed"]).otherwise(F.lit(0).cast("long"))),
        F.lit(0).cast("long"),
        lambda total, removed: total + removed,
    )
    shares = summed.withColumn("shapley", F.map_from_entries(F.transform(F.col("orders")[0], lambda b: F.struct(b, removed_by(b)))))
    place = lambda i: F.struct((i / steps).cast("int").alias("order"), (i % steps).alias("k"))
    return (
        shares.select("part", "orders", "shapley", F.posexplode("counts").alias("i", "count"))
        .withColumn("at", place(F.col("i")))
        .select(
            "part",
            names[F.col("at.order")].alias("filter_order"),
            (F.col("at.k") + 1).alias("step"),
            *(F.col(f"count.{name}").alias(name) for name in COUNTS),
            F.col("shapley")[F.col("orders")[F.col("at.order")][F.col("at.k")]].alias("shapley"),
        )
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes from each source of the stored documents, in every order of the filters."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return interactions(mask_cells(docs, read_table(spark, folder, "labels")))

"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_bits`` of each other are found by deletion variants.
The 64 bits are cut into so few segments that one of them differs by at most
one bit.  Each segment is indexed once for every bit with that bit blanked out,
so two such segments agree in at least one variant.  An equality join on the
variants gives the candidates, and their distance is then verified.

Only distinct fingerprints take part, so exact copies cost nothing.  A variant
shared by very many fingerprints (thousands of near copies) is not expanded
into pairs: see ``_crowded_links``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tollcast.llm.common import shielded, stored
from tollcast.llm.components import components
from tollcast.sources.tables import read_table

BITS = 64
HASH_SEED = 42
#: Words per shingle and the largest number of differing bits between near copies.
SHINGLE_WORDS = 3
MAX_BITS = 2
#: A variant held by more fingerprints than this goes the other, equally exact way.
PAIRED_MEMBERS = 8
_HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set if over half of its shingles' hashes set it.

    Case is ignored for A-Z.  A text of fewer words is one shingle; one without
    words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    total, counts = len(words) - width + 1, np.zeros(BITS, dtype=np.int64)
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    for start in range(0, total, _HASHED_AT_ONCE):
        size = min(_HASHED_AT_ONCE, total - start)
        part = np.fromiter(hashes, dtype="<u8", count=size)
        counts += np.unpackbits(part.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and ``fp``, the fingerprint of ``text`` as a signed 64-bit integer."""
    source = docs.select(*keep, F.col("text").cast("binary").alias("fp"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = (fingerprint(text.as_py(), shingle_words) for text in batch.column(len(keep)))
            signed = np.fromiter(prints, dtype=np.uint64, count=batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(signed)], names=[*keep, "fp"])

    schema = source.drop("fp").schema.add("fp", "long")
    return source.mapInArrow(run, schema)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fp`` once for every bit: the segment that holds this bit, with the bit blanked out."""
    segments = max_bits // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    masks = [
        _signed(((1 << high) - (1 << low)) & ~(1 << bit))
        for low, high in zip(bounds, bounds[1:])
        for bit in range(low, high)
    ]
    blanked = F.array(*(F.col("fp").bitwiseAND(F.lit(mask)) for mask in masks))
    return prints.select("fp", F.posexplode(blanked).alias("bit", "rest"))


def _crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """All groups of fingerprints within ``max_bits``, without pairing up a crowd.

    Two fingerprints differ by at most two bits exactly if some value differs
    from each by at most one.  Every fingerprint names all values so near to
    it, and those that name the same value are linked to the smallest of them.
    With more bits allowed, pairs one step further apart are met by naming
    values half as far away.
    """
    reach = prints.select("fp", F.col("fp").alias("near"))
    flips = F.array(*(F.lit(_signed(1 << bit)) for bit in range(BITS)))
    for _ in range(max_bits // 2):
        flipped = reach.select("fp", "near", F.explode(flips).alias("flip")).select("fp", F.col("near").bitwiseXOR(F.col("flip")))
        reach = reach.union(flipped).distinct() if max_bits > 3 else reach.union(flipped)
    hubs = reach.groupBy("near").agg(F.min("fp").alias("hub"), F.max("fp").alias("last")).where("hub <> last")
    return reach.join(hubs.select("near", "hub").hint("merge"), "near").where("fp <> hub").select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct()


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fp`` within ``max_bits`` of each other.

    Directly or through others: every such pair ends in one component, and no
    link joins fingerprints further apart.  ``max_bits`` is even.

    Variants repeat each fingerprint many times, which files hold in little
    space.  Their joins are sorted merges, since Spark would judge them by the
    size of the files and send all variants to every executor.
    """
    if max_bits % 2 or max_bits < 2:
        raise ValueError("max_bits must be 2, 4, 6, ...")
    variants = _variants(prints, max_bits)
    shared = variants.groupBy("bit", "rest").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(variants.join(shared.hint("merge"), ["bit", "rest"]), "simhash-variants")
    few = members.where(F.col("members") <= PAIRED_MEMBERS).drop("members")
    pairs = (
        few.withColumnRenamed("fp", "a")
        .join(few.withColumnRenamed("fp", "b").hint("merge"), ["bit", "rest"])
        .where((F.col("a") < F.col("b")) & (_distance(F.col("a"), F.col("b")) <= max_bits))
        .select("a", "b")
    )
    crowd = members.where(F.col("members") > PAIRED_MEMBERS).select("fp").distinct()
    return pairs.union(_crowded_links(crowd, max_bits)).distinct()


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fp``, the ``root`` of its component and ``first``, the component's row of smallest ``doc_id``, nulls last."""
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    distinct = prints.groupBy("fp").agg(F.min(row).alias("own"))
    roots = components(near_links(distinct.select("fp"), max_bits))
    grouped = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "own", F.coalesce("root", "fp").alias("root"))
    return grouped.join(grouped.groupBy("root").agg(F.min("own").alias("first")), "root").select("fp", "root", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` linked to it, for every row.

    Null, empty and blank texts share fingerprint zero and are linked like any
    others.  Repeated rows fall into one component.  A component whose ids are
    all null has a null ``component_id``.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    prints = stored(with_fingerprint(rows, ["doc_id", "row"], shingle_words), "simhash-prints")
    groups = _groups(prints, max_bits).select("fp", F.col("first.doc_id").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component one row of smallest ``doc_id`` stays."""
    renamed, columns = shielded(docs, ("doc_id", "text"))
    rows = renamed.withColumn("row", F.monotonically_increasing_id())
    prints = stored(with_fingerprint(rows, rows.columns, shingle_words), "simhash-documents")
    chosen = _groups(prints.select("doc_id", "row", "fp"), max_bits).select(F.col("first.row").alias("row")).distinct()
    return prints.join(chosen, "row", "left_semi").select(*columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

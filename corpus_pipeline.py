"""Turns the stored documents into tokenised training data.

Each stage works on everything that the one before it kept, which is written as
Parquet in between, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm import byte_bpe, line_dedup, mixing, quality_rules, simhash
from tollcast.llm.common import stored
from tollcast.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that ten or more documents share; ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target needs."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    coded = byte_bpe.round_trip(docs)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return coded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs

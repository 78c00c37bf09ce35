"""The stages from stored documents to tokens, together, on made-up documents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tollcast.sources.tables import read_table

SHARED = "Share this made-up page with your friends"


def body(i: int) -> str:
    draw = np.random.default_rng(i)
    return " ".join("".join(draw.choice(list("abcdefghijklmnopqrst"), draw.integers(3, 9))) for _ in range(90))


@pytest.fixture(scope="module")
def stages(spark, small, tmp_path_factory):
    """What every stage keeps, by its name, from 60 good documents, 12 copies, and others that are too short or empty."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: f"{body(i)}\n{SHARED}" for i in range(60)}
    texts |= {100 + i: texts[0] for i in range(12)}
    texts |= {200: "too short", 201: "", 202: None, 203: "again and again " * 100}
    columns = read_table(spark, small, "documents").schema
    rows = spark.createDataFrame([(i, text, f"s{i % 2}") for i, text in texts.items()], "doc_id long, text string, source string")
    given = {"doc_id": F.col("doc_id"), "text": F.col("text"), "source": F.col("source"), "lang": F.lit("en"), "n_chars": F.length("text")}
    docs = rows.select(*(given.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in columns))
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    kept, docs = {}, read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept[name] = docs
    return folder, texts, kept


def ids(docs):
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_takes_effect_and_keeps_the_columns(spark, stages):
    folder, texts, kept = stages
    columns = read_table(spark, folder, "documents").columns
    assert all(docs.columns == columns for name, docs in kept.items() if name != "tokens")
    good = [i for i in texts if i < 200]
    assert ids(kept["quality rules"]) == ids(kept["line dedup"]) == good
    assert {r.doc_id: (r.text, r.n_chars) for r in kept["line dedup"].collect()} == {i: ("", 0) if i == 0 or i >= 100 else (body(i), len(body(i))) for i in good}
    left = ids(kept["near-duplicates"])
    assert left == list(range(60))
    assert set(ids(kept["source mixing"])) <= set(left)


def test_the_whole_run_gives_tokens_that_decode_to_the_texts(spark, stages):
    folder, _, kept = stages
    found = corpus_pipeline.run(spark, folder)
    assert ids(found) == ids(kept["source mixing"]) and len(ids(found)) > 50
    assert found.where("not exact or n_tokens * 4 != octet_length(ids)").count() == 0
    assert found.columns == kept["tokens"].columns

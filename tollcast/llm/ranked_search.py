"""Exact top-k search by BM25 with an inverted index.

The documents are indexed in shards, and queries are run in batches of bounded
size against all shards.  Whole documents as queries share their common words
with most other documents.  The scores of common words therefore come from one
matrix product for many queries at once, and postings are followed only for the
other words.  These sums are rounded; documents that may be among the best are
scored again exactly.

A part of the shards is searched first.  The worst of the best documents found
there is a threshold for all other shards, which return only what reaches it.
Scores use document counts and lengths of the whole corpus, so the best of each
shard merge into the exact best overall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollcast.llm.common import slices, stored
from tollcast.llm.hmm_model import encode
from tollcast.session import run_folder
from tollcast.sources.tables import read_table

TOP = 10
K1, B = 1.2, 0.75
SHARD_BYTES = 24 << 20
#: A word in at least this share of a shard's documents is common.
COMMON = 0.05
#: Bounds the matrix of common words.
COMMON_BYTES = 64 << 20
#: Bounds the scores that one matrix product gives.
SCORES_AT_ONCE = 1 << 20
#: One shard in this many is searched first.
FIRST_EVERY = 8
#: Queries sent to the shards at once.
QUERY_BATCH = 2_000
#: One document in this many serves as a query of the stored search job.
QUERY_EVERY = 50

_SHARD = "ids array<long>, lengths binary, terms binary, starts binary, docs binary, times binary"
_FOUND = "query_id long, doc_id long, score double"


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges in a row, and the size of each range."""
    sizes = ends - starts
    numbers = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    numbers += np.arange(len(numbers))
    return numbers, sizes


def index_shards(docs: DataFrame) -> DataFrame:
    """Inverted indexes over ``doc_id`` and the binary ``text``, each of about ``SHARD_BYTES`` of text.

    ``terms`` are sorted word hashes; the postings of term ``i`` are
    ``docs[starts[i]:starts[i + 1]]`` with ``times`` of occurrence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            found = encode(text.as_py() or b"" for text in batch.column("text"))
            doc = np.repeat(np.arange(len(found.lengths), dtype=np.int64), found.lengths)
            by_hash = np.argsort(found.hashes[1:], kind="stable") + 1
            rank = np.empty(len(found.hashes), dtype=np.int64)
            rank[by_hash] = np.arange(len(by_hash))
            words = found.tokens > 0
            pairs, times = np.unique(rank[found.tokens[words]] * batch.num_rows + doc[words], return_counts=True)
            term, doc = np.divmod(pairs, batch.num_rows)
            starts = np.searchsorted(term, np.arange(len(by_hash) + 1))
            arrays = [found.lengths - 1, found.hashes[by_hash], starts, doc.astype(np.int32), times.astype(np.int32)]
            columns = [pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)]
            yield pa.RecordBatch.from_arrays(columns, names=["ids", "lengths", "terms", "starts", "docs", "times"])

    return docs.mapInArrow(run, _SHARD)


def stored_shards(docs: DataFrame) -> DataFrame:
    """The shards of :func:`index_shards`, each in a file of its own.

    A reader takes many rows of a file at once, and a shard is a very large row.
    """
    shards, path = index_shards(docs), run_folder(docs.sparkSession, "search-shards")
    shards.write.option("maxRecordsPerFile", 1).parquet(path)
    return docs.sparkSession.read.schema(shards.schema).parquet(path)


@dataclass(frozen=True)
class Queries:
    """A batch of queries: the words of query ``i`` are ``terms[words[starts[i]:starts[i + 1]]]``."""

    ids: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    terms: np.ndarray  # sorted
    weights: np.ndarray  # of each term
    least: np.ndarray  # lower scores are not among the best


@dataclass
class Shard:
    """A shard ready to be searched."""

    ids: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    scores: np.ndarray  # of each posting, before the term's weight
    column: np.ndarray  # of each term in the matrix of common words, or -1
    common: np.ndarray  # common words by documents
    doc_starts: np.ndarray  # the same postings by document
    doc_terms: np.ndarray
    doc_scores: np.ndarray

    @staticmethod
    def load(row: dict[str, bytes], ids: np.ndarray, mean_length: float) -> Shard:
        lengths, docs, times = (np.frombuffer(row[name], dtype=np.int32) for name in ("lengths", "docs", "times"))
        terms, starts = (np.frombuffer(row[name], dtype=np.int64) for name in ("terms", "starts"))
        scores = times * (K1 + 1) / (times + (K1 * (1 - B + B * lengths / mean_length))[docs])
        found = np.diff(starts)
        most = COMMON_BYTES // (4 * max(len(ids), 1))
        chosen = np.argsort(-found, kind="stable")[:most]
        chosen = chosen[found[chosen] >= max(COMMON * len(ids), 1)]
        column = np.full(len(terms), -1, dtype=np.int32)
        column[chosen] = np.arange(len(chosen))
        common = np.zeros((len(chosen), len(ids)), dtype=np.float32)
        for place, term in enumerate(chosen):
            postings = slice(starts[term], starts[term + 1])
            common[place, docs[postings]] = scores[postings]
        # Small numbers are sorted much faster.
        by_doc = np.argsort(docs.astype(np.uint16) if len(ids) <= 1 << 16 else docs, kind="stable")
        doc_starts = np.append(0, np.cumsum(np.bincount(docs, minlength=len(ids))))
        doc_terms = np.repeat(np.arange(len(terms), dtype=np.int32), found)[by_doc]
        return Shard(ids, terms, starts, docs.astype(np.int64), scores, column, common, doc_starts, doc_terms, scores[by_doc])

    def search(self, queries: Queries, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query with results its number and up to ``top`` documents (places and scores); equal scores by smaller id."""
        at = np.searchsorted(self.terms, queries.terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == queries.terms[here]
        known = here[queries.words]
        query = np.repeat(np.arange(len(queries.ids)), np.diff(queries.starts))[known]
        term, weight = at[queries.words[known]], queries.weights[queries.words[known]]
        edges = np.searchsorted(query, np.arange(len(queries.ids) + 1))
        common = self.column[term] >= 0
        size = max(SCORES_AT_ONCE // max(len(self.ids), 1), 1)
        slack = 1 - (len(self.common) + 8) * 2.0**-23  # bounds the rounding of the sums in single precision
        weights = np.zeros(len(self.terms))
        for first in range(0, len(queries.ids), size):
            part = slice(edges[first], edges[min(first + size, len(queries.ids))])
            wanted = np.zeros((min(size, len(queries.ids) - first), len(self.common)), dtype=np.float32)
            wanted[query[part][common[part]] - first, self.column[term[part][common[part]]]] = weight[part][common[part]]
            for number, total in enumerate(wanted @ self.common, first):
                own = slice(edges[number], edges[number + 1])
                terms, rare = term[own], ~common[own]
                postings, sizes = _ranges(self.starts[terms[rare]], self.starts[terms[rare] + 1])
                total += np.bincount(self.docs.take(postings), self.scores.take(postings) * np.repeat(weight[own][rare], sizes), len(total))
                found = np.flatnonzero(total >= max(float(queries.least[number]) * slack, 1e-30))
                if len(found) > top:
                    near = total[found]
                    found = found[near >= float(np.partition(near, -top)[-top]) * slack]
                if len(found):
                    weights[terms] = weight[own]
                    exact = self._exact(found, weights)
                    weights[terms] = 0
                    best = np.lexsort((self.ids[found], -exact))[:top]
                    best = best[exact[best] >= queries.least[number]]
                    yield number, found[best], exact[best]

    def _exact(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of some documents, summed in the order of their terms so that equal texts score the same."""
        postings, sizes = _ranges(self.doc_starts[docs], self.doc_starts[docs + 1])
        return np.bincount(np.repeat(np.arange(len(docs)), sizes), weights[self.doc_terms[postings]] * self.doc_scores[postings], len(docs))


def _terms(shards: DataFrame) -> DataFrame:
    """``term`` and ``documents``, how many documents of a shard hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts = np.diff(np.frombuffer(starts, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms, dtype=np.int64)), pa.array(counts)], names=["term", "documents"])

    return shards.select("terms", "starts").mapInArrow(run, "term long, documents long")


def _query_terms(queries: DataFrame) -> DataFrame:
    """``query_id`` and each distinct word hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            found = encode(text.as_py() or b"" for text in batch.column("text"))
            query = np.repeat(np.arange(len(found.lengths), dtype=np.int64), found.lengths)
            pairs = np.unique(query[found.tokens > 0] * len(found.hashes) + found.tokens[found.tokens > 0])
            query, token = np.divmod(pairs, len(found.hashes))
            ids = batch.column("query_id").take(pa.array(query))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.hashes[token])], names=["query_id", "term"])

    return queries.mapInArrow(run, "query_id long, term long")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for every query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` holds ``doc_id`` and ``text``, ``queries`` holds ``query_id`` and
    ``text``.  Words are compared with A-Z in lower case; a repeated query word
    counts once.  Equal scores are ranked by ``doc_id``.  Texts without words
    are never found and find nothing; rows with null ids are left out.  A
    repeated document row is a document of its own, and of repeated query rows
    one counts.
    """
    spark = docs.sparkSession
    binary = F.col("text").cast("binary").alias("text")
    shards = stored_shards(docs.where("doc_id is not null").select("doc_id", binary))
    length = F.aggregate("ids", F.lit(0).cast("long"), lambda n, _: n + 1)
    n_docs = shards.agg(F.sum(length)).first()[0] or 0
    n_words = _total_words(shards)
    wanted = _query_terms(queries.where("query_id is not null").select("query_id", binary)).distinct()
    counts = _terms(shards).groupBy("term").agg(F.sum("documents").alias("documents"))
    weight = F.log1p((F.lit(n_docs) - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    entry = F.struct("term", weight.alias("weight"))
    weighted = wanted.join(counts, "term").groupBy("query_id").agg(F.sort_array(F.collect_list(entry)).alias("terms"))
    weighted = stored(weighted, "search-queries")
    batches = max(math.ceil(weighted.count() / QUERY_BATCH), 1)
    names = sorted(row[0] for row in shards.select("_metadata.file_name").distinct().collect())
    is_first = F.col("_metadata.file_name").isin(names[::FIRST_EVERY])
    first, others = shards.where(is_first), shards.where(~is_first)
    mean_length, results = n_words / max(n_docs, 1), run_folder(spark, "search-results")
    for number in range(batches):
        batch = _batch(weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(batches)) == number))
        _search_batch(first, batch, mean_length, top).write.parquet(f"{results}/first-{number}")
        batch = _with_least(batch, spark.read.schema(_FOUND).parquet(f"{results}/first-{number}"), top)
        _search_batch(others, batch, mean_length, top).write.parquet(f"{results}/others-{number}")
    found = spark.read.schema(_FOUND).option("recursiveFileLookup", True).parquet(results)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")


def _total_words(shards: DataFrame) -> int:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(np.frombuffer(x, dtype=np.int32).sum()) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64())], names=["words"])

    return shards.select("lengths").mapInArrow(run, "words long").agg(F.sum("words")).first()[0] or 0


def _batch(queries: DataFrame) -> Queries:
    """Queries for the shards, at most about ``QUERY_BATCH``."""
    found = queries.toArrow()
    sizes = found.column("terms").combine_chunks().value_lengths().to_numpy()
    entries = found.column("terms").combine_chunks().flatten()
    terms, first, words = np.unique(entries.field("term").to_numpy(), return_index=True, return_inverse=True)
    weights = entries.field("weight").to_numpy()[first]
    ids = found.column("query_id").to_numpy()
    return Queries(ids, np.append(0, np.cumsum(sizes)), words.astype(np.int32), terms, weights, np.zeros(len(ids)))


def _with_least(queries: Queries, found: DataFrame, top: int) -> Queries:
    """``queries`` with the lowest score that may still be among the ``top`` best, by what some shards have ``found``."""
    scores = F.sort_array(F.collect_list("score"), asc=False)
    least = dict(found.groupBy("query_id").agg(F.get(scores, F.lit(top - 1)).alias("least")).dropna().collect())
    return replace(queries, least=np.array([least.get(query, 0.0) for query in queries.ids.tolist()], dtype=np.float64))


def _search_batch(shards: DataFrame, queries: Queries, mean_length: float, top: int) -> DataFrame:
    """The best documents of every shard for a batch of queries."""
    shared = shards.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = {name: batch.column(name)[number].as_py() for name in ("lengths", "terms", "starts", "docs", "times")}
                shard = Shard.load(row, batch.column("ids")[number].values.to_numpy(), mean_length)
                found = list(shard.search(shared.value, top))
                if found:
                    numbers, places, scores = zip(*found, strict=True)
                    ids = np.repeat(shared.value.ids[list(numbers)], [len(x) for x in places])
                    columns = [ids, shard.ids[np.concatenate(places)], np.concatenate(scores)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "doc_id", "score"])

    return shards.mapInArrow(run, _FOUND)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every fiftieth one, by BM25 over all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    queries = docs.where(F.col("doc_id") % QUERY_EVERY == 0).withColumnRenamed("doc_id", "query_id")
    return search(docs, queries)

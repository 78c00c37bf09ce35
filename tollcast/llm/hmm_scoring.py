"""Scoring documents with the hidden Markov language model of ``hmm_model``.

The corpus is encoded once into blocks of documents, each with its own
vocabulary.  Word counts are summed over all blocks by word hash.  Words that
make up at least one token in ``COMMON_WORDS`` are common, so there are at most
that many: every task learns how each of them is dealt to the latent states.
All rarer words are dealt alike, each by its own count.

Baum-Welch runs over the blocks where they lie.  Every task adds up the expected
counts of its documents, and only these sums travel.  For the scores, the counts
of rare words are joined to the blocks that hold them, so no task ever holds the
vocabulary of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm.common import bucketed, held_out, slices
from tollcast.llm.hmm_model import STATES, Chain, Hmm, encode, expected_counts, first_shares, log_likelihood
from tollcast.sources.tables import read_table

BLOCK_BYTES = 8 << 20
TRAINING_ROUNDS = 4
#: A word is common if it is at least one in so many training tokens.
COMMON_WORDS = 2_000_000
#: One document in this many is held out from learning, the one with this remainder.
HELD_OUT_OF, HELD_OUT_PART = 7, 2

_BLOCK = (
    "block long, ids array<long>, held array<boolean>, lengths binary, tokens binary, "
    "hashes binary, seen binary"
)
_STATE_NAMES = [f"state{i}" for i in range(STATES)]
#: Expected counts in each state, by row: the common words, all rare ones, each state moved from, the starts.
_EXPECTED = ", ".join(["row int", *(f"{name} double" for name in _STATE_NAMES)])
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _numbers(batch: pa.RecordBatch | pa.Table, name: str, dtype: type, row: int = 0) -> np.ndarray:
    return np.frombuffer(batch.column(name)[row].as_py(), dtype=dtype)


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of about ``BLOCK_BYTES`` of text from ``doc_id``, ``held`` and the binary ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            found = encode(text.as_py() or b"" for text in batch.column("text"))
            training = np.repeat(~batch.column("held").to_numpy(zero_copy_only=False).astype(bool), found.lengths)
            seen = np.bincount(found.tokens[training], minlength=len(found.hashes)).astype(np.int32)
            arrays = [found.lengths, found.tokens, found.hashes, seen]
            columns = [[first + number], [batch.column("doc_id").to_pylist()], [batch.column("held").to_pylist()]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int64()),
                    pa.array(columns[1], pa.list_(pa.int64())),
                    pa.array(columns[2], pa.list_(pa.bool_())),
                    *(pa.array([x.tobytes()], pa.binary()) for x in arrays),
                ],
                names=["block", "ids", "held", "lengths", "tokens", "hashes", "seen"],
            )

    return docs.mapInArrow(run, _BLOCK)


@dataclass(frozen=True)
class Learned:
    """What every task is told: the chain, the common words by hash with their counts, and how words are dealt.

    ``dealt`` has a row for each common word and one, the last, for all rare
    words together; ``rare_count`` is how often a rare word occurs on average.
    """

    chain: Chain
    words: np.ndarray
    counts: np.ndarray
    dealt: np.ndarray
    rare_count: float

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each word in ``dealt``."""
        if not len(self.words):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def over(self, rows: np.ndarray, counts: np.ndarray, size: int) -> Hmm:
        """The model of a block whose words have these rows and training counts."""
        rare = self.dealt[-1] / max(self.dealt[-1].sum(), 1e-300)
        common = (rows < len(self.words))[:, None]
        return self.chain.over(np.where(common, self.dealt[rows], rare * counts[:, None]), size)


def _vocabularies(blocks: DataFrame, without: Broadcast | None = None) -> DataFrame:
    """One row for each word of each block: its hash and training count there; not for common words of ``without``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes, seen = _numbers(batch, "hashes", np.int64, row), _numbers(batch, "seen", np.int32, row)
                pos = np.arange(len(hashes), dtype=np.int32)
                if without is not None:
                    pos = pos[without.value.rows(hashes) == len(without.value.words)]
                block = np.full(len(pos), batch.column("block")[row].as_py(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (block, pos, hashes[pos], seen[pos])], names=["block", "pos", "word", "seen"]
                )

    source = blocks.select("block", "hashes", "seen")
    return source.mapInArrow(run, "block long, pos int, word long, seen int")


def _begin(counts: DataFrame, n_tokens: int, n_words: int) -> Learned:
    """Common words with their counts dealt to the states for the first round."""
    common = counts.where(F.col("count") * COMMON_WORDS >= n_tokens).orderBy("word").toArrow()
    words, found = common.column("word").to_numpy(), common.column("count").to_numpy()
    rare = n_tokens - found.sum()
    dealt = np.vstack([first_shares(words) * found[:, None], np.full(STATES, rare / STATES)])
    return Learned(Chain.initial(dealt.sum(axis=0)), words, found, dealt, rare / max(1, n_words - len(words)))


def _train(blocks: DataFrame, learned: Learned, size: int) -> Learned:
    """One Baum-Welch round over the documents that are not held out."""
    n_rows = len(learned.dealt)
    shared = blocks.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_rows + STATES + 1, STATES))
        for batch in batches:
            for row in range(batch.num_rows):
                lengths, tokens = _numbers(batch, "lengths", np.int32, row), _numbers(batch, "tokens", np.int32, row)
                used = ~np.array(batch.column("held")[row].as_py(), dtype=bool)
                rows = shared.value.rows(_numbers(batch, "hashes", np.int64, row))
                model = shared.value.over(rows, np.full(len(rows), shared.value.rare_count), size)
                counts = expected_counts(model, tokens[np.repeat(used, lengths)], lengths[used])
                for state in range(STATES):
                    total[:n_rows, state] += np.bincount(rows, weights=counts[: len(rows), state], minlength=n_rows)
                total[n_rows:] += counts[len(rows) :]
        found = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), *(pa.array(x) for x in total[found].T)], names=["row", *_STATE_NAMES]
        )

    partial = blocks.select("lengths", "held", "tokens", "hashes").mapInArrow(run, _EXPECTED)
    # At most COMMON_WORDS rows and a few more, whatever the corpus.
    summed = partial.groupBy("row").agg(*(F.sum(name).alias(name) for name in _STATE_NAMES)).toArrow()
    total = np.zeros((n_rows + STATES + 1, STATES))
    total[summed.column("row").to_numpy()] = np.stack([summed.column(name).to_numpy() for name in _STATE_NAMES], axis=1)
    shared.unpersist()
    dealt, chain = total[:n_rows], Chain.from_counts(np.vstack([total[n_rows:], total[:n_rows].sum(axis=0)]))
    return Learned(chain, learned.words, learned.counts, dealt, learned.rare_count)


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document's whole text under the model and under plain word counts.

    ``docs`` holds ``doc_id``, ``text`` and ``held``; the model learns from rows
    where ``held`` is false.  ``base_score`` uses word counts smoothed by one,
    ``n_known`` counts tokens met in training and ``train_tokens`` all training
    tokens.  Null and empty texts are the end mark alone.  Repeated rows count
    each time; without training documents all words are equally unknown.
    """
    texts = docs.select("doc_id", "held", F.col("text").cast("binary").alias("text"))
    blocks = bucketed(encode_blocks(texts), "block", "lm_blocks")
    seen = _vocabularies(blocks).where("seen > 0").groupBy("word").agg(F.sum("seen").alias("count"))
    counts = bucketed(seen, "word", "lm_counts")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    size = n_tokens + n_words + 1
    learned = _begin(counts, n_tokens, n_words)
    for _ in range(TRAINING_ROUNDS):
        learned = _train(blocks, learned, size)
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(block: pa.Table, rare: pa.Table) -> pa.Table:
        lengths, tokens = _numbers(block, "lengths", np.int32), _numbers(block, "tokens", np.int32)
        rows = shared.value.rows(_numbers(block, "hashes", np.int64))
        count = np.append(shared.value.counts, 0)[rows].astype(float)
        if rare.num_rows:
            count[rare.column("pos").to_numpy()] = rare.column("count").to_numpy()
        starts = np.cumsum(lengths) - lengths
        base = np.log10((count + 1) / size)
        return pa.table(
            {
                "doc_id": pa.array(block.column("ids")[0].as_py(), pa.int64()),
                "held_out": pa.array(block.column("held")[0].as_py(), pa.bool_()),
                "n_tokens": lengths.astype(np.int64),
                "n_known": np.add.reduceat((count > 0)[tokens].astype(np.int64), starts),
                "train_tokens": np.full(len(lengths), n_tokens, dtype=np.int64),
                "base_score": np.add.reduceat(base[tokens], starts),
                "score": log_likelihood(shared.value.over(rows, count, size), tokens, lengths) / np.log(10),
            }
        )

    rare = _vocabularies(blocks, shared).select("block", "pos", "word").join(counts, "word").drop("word")
    needed = blocks.select("block", "ids", "held", "lengths", "tokens", "hashes")
    return needed.groupBy("block").cogroup(rare.groupBy("block")).applyInArrow(run, _SCORES)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, with one document in seven held out from learning."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs.select("doc_id", "text", held_out("doc_id", HELD_OUT_OF, HELD_OUT_PART).alias("held")))

"""Byte-level BPE: encode whole texts to token ids and decode ids back to bytes.

Spark splits the documents over tasks; inside a task DuckDB does the merging as
a recursive query.  Every symbol of a word is a row whose ``place`` holds the
word's number and the symbol's position.  A step pairs each row with its right
neighbour, looks the pair up in the merge table, finds each word's
lowest-ranked pair (the leftmost of equals) and contracts it.  A word leaves
the recursion when none of its pairs is in the merge table.  Decoding joins the
ids to their bytes and aggregates them in order.

Each distinct word is merged once and remembered up to a bound, so memory
follows neither the partition nor the table.  The vocabulary is a fixed file
of tens of thousands of tokens and travels with the tasks.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm.common import put_column, slices
from tollcast.sources.tables import read_table

#: How the vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Finds a space beside another white-space character.
DOUBLE_BLANK = regex.compile(r" \s|\s ").search
#: Bytes of text handled at once, words remembered per process, symbols merged in one query.
CHUNK_BYTES = 2 << 20
KNOWN_WORDS = 600_000
QUERY_SYMBOLS = 1 << 17
#: Token ids decoded in one query, and characters of a text that are split at once.
QUERY_IDS = 1 << 19
PART_CHARS = 1 << 20
#: A space between two visible characters, where a piece always starts.
PART_START = regex.compile(r"(?<=\S) (?=\S)")
#: The recursion keeps every step, so its rows grow with the square of a word's
#: length.  Longer words are contracted in the same order with a priority queue.
LONG_WORD = 200

MERGE_SQL = """
with recursive step(round, place, tok) as (
    select 0, place, tok from symbols
    union all
    (
        with pairs as materialized (
            select round, place, tok,
                   lag(place) over w as left_place, lead(place) over w as right_place, lead(tok) over w as right_tok
            from step window w as (order by place)
        ), best as (
            select p.place >> 32 as word, min((m.merged::bigint << 32) | (p.place & 4294967295)) as best
            from pairs p join merges m on m.left_tok = p.tok and m.right_tok = p.right_tok
            where p.place >> 32 = p.right_place >> 32
            group by 1
        )
        select round + 1, place, if(place & 4294967295 = best & 4294967295, best >> 32, tok)::int
        from pairs join best on word = place >> 32
        where left_place is distinct from ((word << 32) | (best & 4294967295))
    )
)
select (s.place >> 32)::int as word, s.tok
from step s join (select place >> 32 as word, max(round) as round from step group by 1) l
  on l.word = s.place >> 32 and l.round = s.round
order by s.place
"""

DECODE_SQL = """
select i.text, string_agg(v.chars, '' order by i.pos)
from ids i join vocabulary v on v.tok = i.tok
group by i.text
"""


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose joined bytes are a token, with that token."""
    rows = [
        (ranks[token[:cut]], ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    left, right, merged = np.array(rows, dtype=np.int32).reshape(-1, 3).T
    return pa.table({"left_tok": left, "right_tok": right, "merged": merged})


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Contract the leftmost lowest-ranked pair until none is left, with a priority queue."""
    end = len(word)
    after = list(range(1, end + 1))  # where the symbol that starts here ends
    before = list(range(-1, end))  # where the symbol on its left starts
    queue = [(ranks[word[i : i + 2]], i, i + 2) for i in range(end - 1) if word[i : i + 2] in ranks]
    heapq.heapify(queue)
    alive = [True] * end
    while queue:
        _, at, stop = heapq.heappop(queue)
        middle = after[at]
        if not alive[at] or middle >= end or after[middle] != stop:
            continue
        alive[middle] = False
        after[at] = stop
        if stop < end:
            before[stop] = at
        for left in (before[at], at):
            if left >= 0 and after[left] < end:
                joined = word[left : after[after[left]]]
                if joined in ranks:
                    heapq.heappush(queue, (ranks[joined], left, left + len(joined)))
    return [ranks[word[i : after[i]]] for i in range(end) if alive[i]]


class Codec:
    """A vocabulary in an in-memory DuckDB of this process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.byte_tokens = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}  # by piece
        self.parts: dict[str, bytes] = {}  # by what follows a single space
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self.loaded: set[str] = set()

    def _query(self, sql: str, name: str, rows: pa.Table, needs: str) -> duckdb.DuckDBPyConnection:
        """Run ``sql`` over ``rows`` as the view ``name``, with the table ``needs`` loaded once."""
        if needs not in self.loaded:
            if needs == "merges":
                table = merge_table(self.ranks)
            else:
                chars = [token.decode("latin-1") for token in self.ranks]  # a character for each byte
                table = pa.table({"tok": pa.array(self.ranks.values(), pa.int32()), "chars": chars})
            self.db.register("given", table)
            self.db.execute(f"create table {needs} as select * from given")
            self.db.unregister("given")
            self.loaded.add(needs)
        self.db.register(name, rows)
        return self.db.execute(sql)

    def _merge(self, pieces: list[str]) -> None:
        """Remember the token ids of distinct short words."""
        if not pieces:
            return
        data = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        word = np.repeat(np.arange(len(data)), lengths)
        pos = np.arange(len(word)) - (np.cumsum(lengths) - lengths)[word]
        symbols = {"place": (word << 32) | pos, "tok": self.byte_tokens[np.frombuffer(b"".join(data), np.uint8)]}
        merged = self._query(MERGE_SQL, "symbols", pa.table(symbols), "merges").fetchnumpy()
        ids = merged["tok"].astype("<u4").tobytes()
        ends = np.append(np.flatnonzero(np.diff(merged["word"])) + 1, len(merged["word"])) * 4
        start = 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            self.known[piece] = ids[start:end]
            start = end

    def _learn(self, pieces: Iterable[str]) -> None:
        """Remember the token ids of pieces that were not met before."""
        pending, symbols = [], 0
        for piece in set(pieces).difference(self.known):
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG_WORD:
                self.known[piece] = np.array(merge_long_word(data, self.ranks), dtype="<u4").tobytes()
            else:
                pending.append(piece)
                symbols += len(data)
                if symbols >= QUERY_SYMBOLS:
                    self._merge(pending)
                    pending, symbols = [], 0
        self._merge(pending)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers, special tokens aside.

        Very long texts are encoded part by part, cut where a piece starts anyway.
        """
        if all(len(text) <= PART_CHARS for text in texts):
            return self._encode(texts)
        return [b"".join(self._encode([part])[0] for part in _parts(text)) for text in texts]

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts that are not too long to split at once.

        A single space between two visible characters always starts a piece.
        Texts are first cut there, and the pattern runs once on each distinct part.
        """
        if len(self.known) > KNOWN_WORDS or len(self.parts) > KNOWN_WORDS:
            self.known.clear()
            self.parts.clear()
        cut = [[text] if DOUBLE_BLANK(text) else text.split(" ") for text in texts]
        heads = [self.split(parts[0]) for parts in cut]
        new = {part: self.split(" " + part) for part in set(chain.from_iterable(p[1:] for p in cut)).difference(self.parts)}
        self._learn(chain(chain.from_iterable(heads), chain.from_iterable(new.values())))
        for part, pieces in new.items():
            self.parts[part] = b"".join(map(self.known.__getitem__, pieces))
        return [
            b"".join(chain(map(self.known.__getitem__, head), map(self.parts.__getitem__, parts[1:])))
            for head, parts in zip(heads, cut, strict=True)
        ]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        lengths = [len(x) // 4 for x in ids]
        tokens = np.frombuffer(b"".join(ids), dtype="<u4").astype(np.int32)
        text = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        found: list[list[str]] = [[] for _ in ids]
        for start in range(0, len(tokens), QUERY_IDS):
            part = slice(start, start + QUERY_IDS)
            rows = pa.table({"text": text[part], "pos": np.arange(len(tokens[part])), "tok": tokens[part]})
            for i, chars in self._query(DECODE_SQL, "ids", rows, "vocabulary").fetchall():
                found[i].append(chars)
        return ["".join(parts).encode("latin-1") for parts in found]


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about ``PART_CHARS``; longer where it has no single space."""
    start = 0
    while start < len(text):
        cut = PART_START.search(text, start + PART_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


_codecs: dict[int, Codec] = {}


def _codec(ranks: dict[bytes, int], pattern: str) -> Codec:
    """One codec per process: reused workers keep their words and tables."""
    key = hash((pattern, len(ranks), frozenset(ranks.items())))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks, pattern)
    return _codecs[key]


def _apply(df: DataFrame, ranks: dict[bytes, int], pattern: str, *steps: tuple[str, str, str]) -> DataFrame:
    """Run steps of ``(action, column, out)`` one after the other on each chunk of rows."""
    source = df.withColumns({out: F.lit(None).cast("binary") for _, column, out in steps if out != column})
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in slices(batches, steps[0][1], CHUNK_BYTES):
            codec = codec or _codec(shared.value, pattern)
            for action, column, out in steps:
                empty = "" if action == "encode" else b""
                values = [x or empty for x in batch.column(column).to_pylist()]
                batch = put_column(batch, out, pa.array(getattr(codec, action)(values), pa.binary()))
            yield batch

    return source.mapInArrow(run, source.schema)


def encode(
    df: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``out``: the token ids of the whole ``text``, as little-endian unsigned 32-bit integers.

    Null and empty texts get no ids.  A column that is already called ``out`` is
    replaced; all others stay.  Repeated rows are encoded alike.
    """
    return _apply(df, ranks, pattern, ("encode", text, out))


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that ``ids`` stand for; null ids give no bytes."""
    return _apply(df, ranks, SPLIT_PATTERN, ("decode", ids, out))


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents with their ``ids`` and the ``decoded`` bytes of these ids, in one pass."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, VOCABULARY_FILE))
    return _apply(docs, ranks, SPLIT_PATTERN, ("encode", "text", "ids"), ("decode", "ids", "decoded"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the decoded bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return round_trip(docs).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Finding personal data: e-mail addresses, IP addresses, card and phone numbers.

Rules with checks (digit counts, Luhn, address ranges) find the well-formed
cases.  A character tagger (``char_tagger``) reads every text whole and adds
what the rules miss: addresses with a spelled-out "at" and "dot", numbers with
unusual separators, phone numbers without a plus sign.  It learns from the rule
spans of the given texts, many of them rewritten in such looser forms.  Rule
spans always stay; the tagger's count only where no rule span lies and where
the text can be what the tagger calls it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

from tollcast.llm.char_tagger import PADDING, CharTagger, char_codes
from tollcast.llm.common import slices
from tollcast.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_WORD_END = re.compile(r"[A-Za-z0-9-]*")
_NUMBER = re.compile(r"[0-9][0-9 ().,:/_-]{4,}[0-9]")
#: Passages to learn from: at most this many with each kind, with other numbers and with neither.
SAMPLE = 300
#: Characters of a passage, and how many are kept on either side of a span.
PASSAGE, AROUND = 80, 32
#: Characters on either side of a tagged place in which its exact borders are sought.
NEAR = 24
#: Tasks that share the sampling of one kind.
SPREAD = 64
#: Bytes of text tagged at once.
TAGGED_BYTES = 4 << 20

# Looser forms: spelled-out or bracketed signs, and phone numbers as dialled within a country or with 00.
_DOT = r"(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| +dot +| \. )"
_AT = r"(?: ?[\[({] ?(?:at|@) ?[\])}] ?| ?@ ?)"
_NAME, _PART = r"[a-z0-9_%+-]{1,64}", r"[a-z0-9-]{1,63}"
_LOOSE = {
    "email": re.compile(
        rf"\b{_NAME}(?:(?:\.|{_DOT}){_NAME}){{0,8}}(?:{_AT}{_PART}(?:(?:\.|{_DOT}){_PART}){{1,8}}| +at +{_PART}(?:{_DOT}{_PART}){{1,8}})\b",
        re.IGNORECASE | re.ASCII,
    ),
    "ip": re.compile(rf"(?<![\d.])\d{{1,3}}(?:(?:\.|{_DOT})\d{{1,3}}){{3}}(?!\.?\d)", re.IGNORECASE | re.ASCII),
    "card": re.compile(r"(?<!\d)(?:\d{4}[ ._/-]{0,3}){3}\d{1,7}(?!\d)|(?<!\d)\d{4}[ ._/-]{1,3}\d{6}[ ._/-]{1,3}\d{5}(?!\d)", re.ASCII),
    "phone": re.compile(
        r"(?<![\d.,/-])(?:00[1-9][\d ()/.-]{6,}\d|\(?0\d{2,4}\)?[ /.-]\d[\d /-]{4,}\d|0[1-9](?: \d\d){4}|\(?\d{3}\)?[ .-]{1,2}\d{3}[ .-]\d{4})(?!\d)",
        re.ASCII,
    ),
}
_AT_AND_DOT = ((" (at) ", " (dot) "), (" [at] ", " [dot] "), (" at ", " dot "), (" AT ", " DOT "), ("(at)", "."), ("[at]", "[dot]"), (" @ ", "."))
_DOTS = ("[.]", "(.)", " dot ", "[dot]", " (dot) ", " . ")
_BREAKS = (".", "/", "_", "  ", " - ")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_MAILBOX))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def rule_spans(text: str) -> list[Span]:
    """Well-formed personal data by kind, then start; matches that fail their check are dropped."""
    if not _SIGN.search(text):
        return []
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    return spans + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def loosened(kind: str, found: str, words: list[str], draw: np.random.Generator) -> str:
    """Well-formed personal data in a looser form; the names in addresses are replaced by ``words``."""

    def pick(options):
        return options[draw.integers(len(options))]

    digits = _digits(found)
    if kind == "email":
        at, dot = pick(_AT_AND_DOT)
        name = pick(words) + (pick((".", "_", "", dot)) + pick(words) if draw.random() < 0.5 else "")
        return name + at + pick(words) + dot + found.rpartition(".")[2]
    if kind == "ip":
        return found.replace(".", pick(_DOTS))
    if kind == "card":
        return pick(_BREAKS).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    last, gap = digits[-10:], pick((" ", "-", ".", " "))
    area = pick((f"({last[:3]}) ", f"{last[:3]}{gap}"))
    return pick((f"00{found[1:]}", f"{area}{last[3:6]}{gap}{last[6:]}", f"0{last[1:4]}{pick(('/', ' ', '-'))}{last[4:]}"))


def _passages(text: str) -> Iterator[tuple[int, str, str, str]]:
    """What a text offers to learn from: the kind, and the text before, in and after a span.

    Kind ``len(KINDS)`` are other numbers; those that might be personal data in
    a looser form are left out.  The next kind is any place without a rule span.
    """
    spans = rule_spans(text)
    taken = np.zeros(len(text) + 1, dtype=bool)
    for kind, start, end in spans:
        taken[start:end] = True
        yield kind, text[max(start - AROUND, 0) : start], text[start:end], text[end : end + AROUND]
    for m in _NUMBER.finditer(text):
        if not taken[m.start() : m.end()].any() and not any(_LOOSE[kind].fullmatch(m[0]) and _fits(kind, m[0]) for kind in KINDS):
            yield len(KINDS), text[max(m.start() - AROUND, 0) : m.start()], m[0], text[m.end() : m.end() + AROUND]
    if text:
        start = xxh64_intdigest(text.encode("utf-8", "replace")) % len(text)
        if not taken[start : start + PASSAGE].any():
            yield len(KINDS) + 1, "", text[start : start + PASSAGE], ""


def _lessons(rows: list[tuple[int, str, str, str]], each: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of ``each`` passages per kind, two in three spans in looser forms; few passages are used repeatedly."""
    draw = np.random.default_rng(0)
    words = sorted({word for _, before, found, after in rows for word in re.findall("[A-Za-z]{3,12}", f"{before} {after}")}) or ["name"]
    codes, tags = np.full((0, PASSAGE), PADDING, np.uint8), np.zeros((0, PASSAGE), np.int8)
    for kind in sorted({row[0] for row in rows}):
        mine = [row for row in rows if row[0] == kind]
        code, tag = np.full((each, PASSAGE), PADDING, np.uint8), np.zeros((each, PASSAGE), np.int8)
        for number in range(each):
            _, before, found, after = mine[number % len(mine)]
            if kind < len(KINDS) and draw.random() < 2 / 3:
                found = loosened(KINDS[kind], found, words, draw)
            start = min(int(draw.integers(AROUND + 1)), len(before))
            text = (before[len(before) - start :] + found + after)[:PASSAGE]
            code[number, : len(text)] = char_codes(text)
            # Other personal data nearby keeps its own tags.
            for other, a, b in reversed(rule_spans(text)):
                tag[number, a:b] = other + 1
            if kind < len(KINDS):
                tag[number, start : start + len(found)] = kind + 1
        codes, tags = np.concatenate([codes, code]), np.concatenate([tags, tag])
    return codes, tags


def _first(rows: DataFrame, by: list[str | Column], count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy("rank", "before", "found", "after"))
    return rows.withColumn("place", place).where(F.col("place") <= count).drop("place")


def train(docs: DataFrame, sample: int = SAMPLE) -> CharTagger | None:
    """A tagger fitted to at most ``sample`` passages of each kind, chosen by hash; none if the rules find nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, dict[tuple[str, str, str], int]] = {}
        for batch in slices(batches, "text", TAGGED_BYTES):
            for text in batch.column(0).to_pylist():
                for kind, *passage in _passages(text or ""):
                    rank = xxh64_intdigest("\0".join(passage).encode("utf-8", "replace")) >> 1
                    kept.setdefault(kind, {})[tuple(passage)] = rank
            for kind, found in kept.items():
                if len(found) > sample:
                    kept[kind] = dict(sorted(found.items(), key=lambda x: (x[1], x[0]))[:sample])
        rows = [{"kind": k, "rank": r, "before": p[0], "found": p[1], "after": p[2]} for k, found in kept.items() for p, r in found.items()]
        names = {"kind": pa.int32(), "rank": pa.int64(), "before": pa.string(), "found": pa.string(), "after": pa.string()}
        yield pa.RecordBatch.from_pylist(rows, pa.schema(names.items()))

    found = docs.select("text").mapInArrow(run, "kind int, rank long, before string, found string, after string").distinct()
    # Every task sends up to ``sample`` passages of a kind, so many tasks share the choice before one ends it.
    spread = F.pmod(F.xxhash64("rank"), F.lit(SPREAD))
    rows = _first(_first(found, ["kind", spread], sample), ["kind"], sample).collect()
    if not any(row.kind < len(KINDS) for row in rows):
        return None
    codes, tags = _lessons(sorted((row.kind, row.before, row.found, row.after) for row in rows), sample)
    tagger = CharTagger(len(KINDS) + 1)
    tagger.fit(codes, tags)
    return tagger


def _fits(kind: str, found: str) -> bool:
    """Whether text in one of the looser forms passes the checks of its kind."""
    digits = _digits(found)
    if kind == "ip":
        return all(int(part) <= 255 for part in re.findall("[0-9]+", found))
    return kind == "email" or (13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


def _added(text: str, rules: list[Span], tagged: list[Span]) -> list[Span]:
    """Personal data where the tagger sees some and no rule span lies.

    The looser forms set exact borders around the tagged place, to whole words,
    and confirm the kind: the tagger's own if it fits, or else another.
    """
    taken = sorted((start, end) for _, start, end in rules)
    starts = np.array([start for start, _ in taken] + [len(text) + 1])
    ends = np.maximum.accumulate(np.array([0] + [end for _, end in taken]))
    added: list[Span] = []
    for tag, start, end in tagged:
        start = max(start - NEAR, added[-1][2] if added else 0)
        until = _WORD_END.match(text, min(end + NEAR, len(text))).end()
        for kind in sorted(range(len(KINDS)), key=lambda k: k != tag - 1):
            matches = (m.span() for m in _LOOSE[KINDS[kind]].finditer(text, start, until) if _fits(KINDS[kind], m[0]))
            # A rule span overlaps if it starts before our end and reaches beyond our start.
            apart = [(a, b) for a, b in matches if a < end and b > start and ends[np.searchsorted(starts, b)] <= a]
            if apart:
                added.extend((kind, a, b) for a, b in apart)
                break
    return added


def find_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``docs`` with ``rules`` and ``added`` in place of ``text``: arrays of ``kind``, ``start`` and ``end``.

    Places count code points, ends exclusive, and spans are ordered by kind and
    start.  Null and empty texts have none; very long texts are read whole, in
    windows.  Columns already called ``rules`` or ``added`` are replaced.
    """
    span = DataType.fromDDL("array<struct<kind:string,start:int,end:int>>")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    others = [c for c in docs.columns if c not in ("text", "rules", "added")]
    source = docs.select(*(F.col(f"`{c}`") for c in others), "text")
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def column(spans: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(x)] for x in spans], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TAGGED_BYTES):
            texts = [text or "" for text in batch.column(len(others)).to_pylist()]
            rules = [rule_spans(text) for text in texts]
            tagged = shared.value.spans(texts) if shared.value else [[]] * len(texts)
            added = [_added(*x) for x in zip(texts, rules, tagged, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column(rules), column(added)], names=[*others, "rules", "added"])

    return source.mapInArrow(run, source.drop("text").schema.add("rules", span).add("added", span))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of well-formed personal data in every document, with a digest of their places and all spans found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    order = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(
        F.transform(
            F.concat("rules", "added"),
            lambda s: F.struct(F.array_position(order, s["kind"]).alias("k"), s["start"].alias("a"), s["end"].alias("b"), s["kind"].alias("kind")),
        )
    )

    def joined(rows, name="kind", start="start", end="end"):
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s[name], s[start], s[end])), ",")

    def count(kind):
        return F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(F.col("rules")), 256).alias("base_sha256"), joined(spans, "kind", "a", "b").alias("spans"))

"""Piecewise hashes: equal for equal texts, near for edited ones, far for others."""

from functools import lru_cache

import numpy as np
import pytest

from tollcast.llm.piecewise_hash import _common, fingerprint, fingerprint_likeness, likeness, piecewise_hash


def prose(seed: int, n: int) -> bytes:
    """Made-up words of two to eight letters."""
    pick = np.random.default_rng(seed)
    letters = "etaoinshrdlu"
    return " ".join("".join(pick.choice(list(letters), pick.integers(2, 9))) for _ in range(n)).encode()


@pytest.mark.parametrize("n", [12, 150, 3000, 40_000])
def test_edits_keep_texts_alike(n):
    text, other = prose(n, n), prose(n + 1, n)
    middle = len(text) // 2
    near = lambda edited: fingerprint_likeness(piecewise_hash(text), piecewise_hash(edited))
    assert near(text) == 1
    assert near(text[:middle] + b"one more word " + text[middle:]) > 0.7
    assert near(text[: 3 * len(text) // 4] + other[: len(text) // 4]) > 0.5
    assert near(text[len(text) // 4 :]) > 0.5
    assert near(other) < (0.45 if n < 100 else 0.15)


def test_texts_of_one_repeated_phrase_stay_alike_when_their_end_changes():
    text = b"in " * 3000
    assert fingerprint_likeness(piecewise_hash(text), piecewise_hash(text[:7000] + prose(1, 300))) > 0.5


def test_common_signatures_are_a_longest_common_subsequence():
    pick = np.random.default_rng(2)
    for _ in range(50):
        a, b = ("".join(pick.choice(list("abc"), pick.integers(0, 12))) for _ in range(2))

        @lru_cache
        def longest(i, j):
            if not i or not j:
                return 0
            return longest(i - 1, j - 1) + 1 if a[i - 1] == b[j - 1] else max(longest(i - 1, j), longest(i, j - 1))

        assert _common(list(a), list(b)) == longest(len(a), len(b))


def test_columns_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " "), (4, "Ünï ☃ \U0001f600"), (4, "Ünï ☃ \U0001f600"), (5, "x" * 2_000_000)]
    frame = spark.createDataFrame(rows, "id long, text string").withColumn("mark", fingerprint("text"))
    found = [(r.id, r.mark) for r in frame.collect()]
    assert [mark for _, mark in found] == [piecewise_hash((text or "").encode()) for _, text in rows]
    near = frame.crossJoin(frame.where("id = 1").selectExpr("mark as empty").limit(1)).select("id", likeness("mark", "empty").alias("near"))
    assert {r.id: r.near for r in near.collect()} == {1: 1.0, 2: 1.0, 3: 0.0, 4: 0.0, 5: 0.0}

"""Filter interactions against removing documents one filter after the other."""

import re
from itertools import permutations

from tollcast.llm import filter_audit

PROSE = " ".join(f"w{i}" for i in range(60))
#: Made-up texts that fail none, one or several filters.
TEXTS = [PROSE, PROSE, PROSE + " $", "same " * 60, "SHOUT " * 60, "", None, "a|b", PROSE.upper(), "Ünï ☃ \U0001f600\v" * 20]


def _failed(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {"A"} if len(words) < 50 else set()
    failed |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
    failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
    failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
    return failed | ({"E"} if copy else set())


def test_every_order_removes_what_it_would_step_by_step(spark):
    docs = [(i, TEXTS[i % len(TEXTS)], ("a", "b", None, "")[i % 7 % 4], "x") for i in range(45)]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 60, 2)] + [(None, 1, True), (4, None, None)]
    labels = [(i, quality, None if toxic is None else int(toxic)) for i, quality, toxic in labels]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, mask string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.mask_cells(frame, marks)).collect()

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    seen, parts = set(), {}
    for i, text, source, _ in docs:
        parts.setdefault(source or "", []).append((i, _failed(text or "", (text or "") in seen)))
        seen.add(text or "")
    expected, shapley = {}, {}
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = {i for i, failed in left if name in failed}
                left = [row for row in left if row[0] not in gone]
                fails = sum(name in failed for _, failed in rows)
                alone = sum(failed == {name} for _, failed in rows)
                counts = (len(left), len(gone), fails - len(gone), alone, len(gone & good), len(gone & toxic))
                expected[part, "".join(order), step] = counts
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    assert len(found) == len(expected) == 600 * len(parts)
    for row in found:
        assert tuple(row[3:9]) == expected[row.part, row.filter_order, row.step]
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, PROSE, "a"), (1, PROSE, "a"), (None, PROSE, "a"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = {(r.part, r.mask): r.n for r in filter_audit.mask_cells(docs, labels).collect()}
    assert cells == {("a", 0): 1, ("a", 16): 2, ("", 1): 1}
    assert filter_audit.interactions(filter_audit.mask_cells(docs.limit(0), labels)).count() == 0

"""The text operators against plain versions of what they compute, on small rows with odd cases."""

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe
from xxhash import xxh64_intdigest

from tollcast.llm import (
    byte_bpe,
    hmm_scoring,
    html_text,
    line_dedup,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    ranked_search,
    simhash,
)
from tollcast.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string"
TOPICS = ("river stone bridge water", "engine motor wheel road", "bread salt oven flour", "violin drum choir song")


def sentence(i: int, n: int = 60) -> str:
    """Made-up text of ``n`` words about one of a few topics, different for every ``i``."""
    pick = np.random.default_rng(i)
    topic = TOPICS[i % len(TOPICS)].split()
    return " ".join(f"{topic[pick.integers(len(topic))]}{pick.integers(40)}" for _ in range(n))


ODD = [None, "", " \n\t", "one", "a\nA \n a", "Ünï ☃ x y \U0001f600", "x" * 20_000, "\n".join(["same line"] * 30)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, sentence(i), "en", f"s{i % 3}") for i in range(40)]
    rows += [(100 + i, text, None, None) for i, text in enumerate(ODD)]
    rows += [rows[0], (None, sentence(5), None, "s0")]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_token_ids_equal_tiktoken_and_decode_to_the_text(docs):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = load_tiktoken_bpe(os.path.join(folder, byte_bpe.VOCABULARY_FILE))
    expected = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.round_trip(docs.withColumn("tok", docs.doc_id)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode() and row.tok == row.doc_id


def test_fingerprints_follow_their_definition():
    text = "The river runs past the old mill and the mill stands still"
    found = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(found[i : i + 3]), 42) for i in range(len(found) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"Two words") == xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def _components(values, most):
    root = {v: v for v in values}
    for a, b in itertools.combinations(sorted(values), 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= most and root[a] != root[b]:
            old, new = root[a], root[b]
            root = {v: new if r == old else r for v, r in root.items()}
    return {frozenset(v for v in root if root[v] == r) for r in set(root.values())}


@pytest.mark.parametrize("most", [2, 4])
def test_near_links_join_exactly_the_near_fingerprints(spark, most):
    pick = np.random.default_rng(most)
    values = {0, -1}
    for centre in pick.integers(-(2**63), 2**63 - 1, 6).tolist():
        for _ in range(15):  # crowds around a centre, and chains leading away from it
            bits = pick.choice(64, pick.integers(0, 5), replace=False).tolist()
            value = (centre ^ sum(1 << b for b in bits)) & (2**64 - 1)
            values.add(value - 2**64 if value >> 63 else value)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), most).collect()
    groups = {v: {v} for v in values}
    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= most
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    assert {frozenset(g) for g in groups.values()} == _components(values, most)


def test_variants_of_fingerprints_are_never_sent_whole_to_every_executor(spark):
    links = simhash.near_links(spark.range(0, 1 << 20, 1 << 10).select(F.xxhash64("id").alias("fp")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_crowds_of_fingerprints_are_never_sent_whole_to_every_executor(spark, scratch):
    spark.range(1000).select(F.col("id").alias("fp")).write.parquet(f"{scratch}/crowd")
    links = simhash._crowded_links(spark.read.parquet(f"{scratch}/crowd"), 2)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_one_document_of_each_near_group_stays(docs):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(0, 0), (100, 100), (101, 100), (102, 100), (None, 5)} <= found
    kept = simhash.keep_one_of_each(docs.withColumn("fp", docs.lang).withColumn("row", docs.lang))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == [*docs.columns, "fp", "row"]
    assert sorted(ids) == sorted({c for _, c in found})


def test_lines_of_many_documents_are_dropped_everywhere(spark):
    rows = [(i, f"own {i}\n  Shared LINE\t\nshared line\n\nend {i % 12}") for i in range(24)]
    rows += [(90, None), (91, ""), (92, "rare\r\nshared line"), (93, "own 1"), (93, "own 1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id as n_lines", "text as line")
    held = Counter(k for _, t in rows for k in {x.strip(" \t\n\v\f\r").lower() for x in (t or "").split("\n")} if k)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if held[x.strip(" \t\n\v\f\r").lower()] < 10]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(frame)
    assert sorted(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect())) == sorted(expected)


def _repeated(words):
    windows = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)})


def test_quality_statistics_and_verdicts(docs):
    rows = quality_rules.judge(quality_rules.with_statistics(docs)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), _repeated(words))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 2 * _repeated(words) > len(words))
        assert row.kept == (not row.base_failed)  # all are alike


def test_outliers_of_a_group_are_rejected(spark):
    rows = [(i, sentence(i), "en", "s") for i in range(150)]
    rows += [(1000 + i, " ".join(f"#{w}$%&|<>*" for w in sentence(i).split()), "en", "s") for i in range(5)]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == set(range(150))


@pytest.mark.parametrize("sources", [1, 12])
def test_outliers_of_small_groups_are_rejected(spark, sources):
    rows = [(i, sentence(i), "en", f"s{i % sources}") for i in range(60)]
    rows += [(1000, " ".join(f"#{w}$%&|<>*" for w in sentence(1).split()), "en", "s0"), (1001, sentence(61), None, None)]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {*range(60), 1001}


def test_sources_are_mixed_to_their_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 37)), "en", ("a", "b", None)[i % 3 if i % 10 else 0]) for i in range(900)]
    rows += [(5000, None, "en", "a"), (5001, "", "en", "empty")]
    frame = spark.createDataFrame(rows, DOCS)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    weights = {"a": 1, "b": 2, "empty": 3, None: 1}
    targets, open_, left = {}, set(sizes), sum(sizes.values())
    while full := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) >= 3 * sizes[s]}:
        targets |= {s: 3 * sizes[s] for s in full}
        left, open_ = left - sum(3 * sizes[s] for s in full), open_ - full
        if not open_:
            break
    targets |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    taken, copies = Counter(), Counter()
    mixed = mixing.mix(frame).collect()
    for row in mixed:
        taken[row.source] += len(row.text.split())
        copies[row.doc_id] += 1
    assert max(copies.values()) <= 3
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 40
    assert sorted(map(str, mixing.mix(frame.repartition(5)).collect())) == sorted(map(str, mixed))


def test_search_equals_scoring_every_document(docs):
    rows = [(i, [w.lower() for w in WORD.findall(t)]) for i, t in texts(docs) if i is not None]
    mean = sum(len(w) for _, w in rows) / len(rows)
    frequency = Counter(w for _, words in rows for w in set(words))
    queries = docs.where("doc_id % 7 = 0").withColumnRenamed("doc_id", "query_id")
    found = {}
    for r in ranked_search.search(docs, queries, top=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.doc_id, r.score))
    for query, text in {r.query_id: r.text or "" for r in queries.collect()}.items():
        wanted = {w.lower() for w in WORD.findall(text)}
        scores = []
        for i, words in rows:
            times = Counter(words)
            weight = {w: math.log1p((len(rows) - frequency[w] + 0.5) / (frequency[w] + 0.5)) for w in wanted & times.keys()}
            total = sum(v * times[w] * 2.2 / (times[w] + 1.2 * (0.25 + 0.75 * len(words) / mean)) for w, v in weight.items())
            if total > 0:
                scores.append(total)
        best = sorted(scores, reverse=True)[:5]
        assert np.allclose([s for *_, s in sorted(found.get(query, []))], best)


def test_search_over_many_shards_returns_the_best_documents_and_little_else(spark, monkeypatch):
    # Made-up texts of frequent and rare words; every tenth is a copy of another one.
    rng = np.random.default_rng(5)
    made = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, 60) if x < 100_000) for _ in range(2_000)]
    made = [made[i // 2] if i % 10 == 0 else text for i, text in enumerate(made)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(40, "doc_id")
    folders = {}
    monkeypatch.setattr(ranked_search, "run_folder", lambda s, purpose: folders.setdefault(purpose, run_folder(s, purpose)))
    found = {}
    for r in ranked_search.search(docs, docs.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.doc_id, r.score))
    words = [Counter(text.split()) for text in made]
    frequency, lengths = Counter(w for x in words for w in x), np.array([x.total() for x in words])
    weight = {w: math.log1p((len(made) - n + 0.5) / (n + 0.5)) for w, n in frequency.items()}
    norms = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    for query in range(0, len(made), 50):
        # Sorted, so that copies get the same sum.
        scores = [sum(weight[w] * x[w] * 2.2 / (x[w] + norm) for w in sorted(words[query].keys() & x.keys())) for x, norm in zip(words, norms, strict=True)]
        best = sorted(range(len(made)), key=lambda i: (-scores[i], i))[:10]
        assert [doc for _, doc, _ in sorted(found[query])] == best
        assert np.allclose([score for *_, score in sorted(found[query])], [scores[i] for i in best])
    returned = spark.read.option("recursiveFileLookup", True).parquet(folders["search-results"]).count()
    assert returned < 40 * 40 * 10 / 2


def test_rules_find_personal_data_and_the_tagger_keeps_them(spark):
    # Made-up addresses and numbers.
    text = "é mail ann.b@mail.example.org or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111, call +49 (30) 1234-5678."
    spans = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.rule_spans(text)]
    assert spans == [
        ("email", "ann.b@mail.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 1234-5678"),
    ]
    frame = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "no data"), (1, text)], "rules long, text string")
    frame = frame.withColumnRenamed("rules", "doc_id").selectExpr("*", "doc_id as added")
    found = personal_data.find_personal_data(frame, personal_data.train(frame)).collect()
    assert sorted((r.doc_id, len(r.rules)) for r in found) == [(1, 4), (1, 4), (2, 0), (3, 0), (4, 0)]


def test_page_text_leaves_out_what_surrounds_the_article():
    story = "The town of the river is known for the mill that was built by the monks in the year of the flood."
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href=x>Home</a></nav>
      <article><h1>A &amp; B</h1><p>{story}</p><p>Short\n  one.</p><script>var a = "<p>x</p>";</script></article>
      <footer>All rights reserved</footer></body></html>"""
    assert html_text.main_text(page) == f"A & B\n{story}\nShort one."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""


@pytest.mark.parametrize(
    "around",
    [
        '<div class="content with-sidebar"><article>{}</article></div>',
        '<div id="page" class="no-comments"><main>{}</main></div>',
        '<article class="post social-share">{}</article>',
        '<main><div class="sidebar-right"><article>{}</article></div></main>',
        '<div class="content with-sidebar">{}</div>',
        '<div class="sidebar-right">{}</div>',
    ],
)
def test_names_of_page_wrappers_do_not_hide_the_text(around):
    story = "The town of the river is known for the mill that was built by the monks in the year of the flood."
    text = f"<p>{story}</p><p>Short one.</p><p>{story}</p>"
    # Made-up remarks of readers and a made-up notice.
    others = f"""<div id="comments"><article class="comment-body"><p>{story} I was there.</p></article></div>
      <div class="cookie-notice"><p>We use cookies to show you the pages that you like and to count the visits.</p></div>"""
    assert html_text.main_text(f"<body>{around.format(text)}{others}</body>") == f"{story}\nShort one.\n{story}"


def test_language_model_base_scores_and_likelihoods(docs):
    frame = docs.selectExpr("doc_id", "text", "coalesce(doc_id, 0) % 4 = 1 as held")
    rows = [(r.doc_id, [*(w.encode().lower() for w in WORD.findall(r.text or "")), None], r.held) for r in frame.collect()]
    counts = Counter(w for _, words, held in rows if not held for w in words)
    total = sum(counts.values())
    expected = [
        (i, held, len(words), sum(w in counts for w in words), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        for i, words, held in rows
    ]
    found = hmm_scoring.score_documents(frame).collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    for a, b in zip(sorted(found, key=key), sorted(expected, key=key), strict=True):
        assert tuple(a)[:5] == b[:5] and math.isclose(a.base_score, b[5], rel_tol=1e-9)
        assert math.isfinite(a.score) and a.score < 0


def test_states_tell_words_with_the_same_ending_apart(spark):
    pick = np.random.default_rng(3)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{n}stone" for n in pick.integers(10, size=80)), i % 5 == 0) for i in range(100)]
    found = hmm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held boolean")).collect()
    # Knowing which ten of the twenty words a text uses halves the choice at each word.
    assert np.mean([(r.score - r.base_score) / r.n_tokens for r in found if r.held_out]) > 0.8 * math.log10(2)


def test_quality_model_tells_held_out_documents_apart(spark):
    rows = [(i, sentence(4 * (i // 2) + i % 2), i % 2) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(frame.drop("quality"), frame.where("doc_id < 120").select("doc_id", "quality"))
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0)], frame.schema)
    scores = {r.doc_id: (r.quality, r.score) for r in quality_model.score(frame.union(odd), model).collect()}
    assert scores[900][1] == scores[901][1] and 0 <= scores[900][1] <= 1
    assert np.mean([(s > 0.5) == q for i, (q, s) in scores.items() if 120 <= i < 900]) > 0.95


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    results = [
        byte_bpe.round_trip(none),
        simhash.near_duplicates(none),
        line_dedup.drop_repeated_lines(none),
        quality_rules.keep_good(none),
        mixing.mix(none),
        ranked_search.search(none, none.withColumnRenamed("doc_id", "query_id")),
        personal_data.find_personal_data(none, personal_data.train(none)),
        html_text.extract(none, html="text"),
        hmm_scoring.score_documents(none.selectExpr("doc_id", "text", "false as held")),
        quality_model.score(none, quality_model.train(none, none.selectExpr("doc_id", "1 as quality"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stored_digests_describe_the_texts(spark, small):
    rows = byte_bpe.token_digests(spark, small).collect()
    stored = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert len(rows) == len(stored)
    assert all(r.decoded_sha256 == hashlib.sha256(stored[r.doc_id]).hexdigest() for r in rows)


def test_each_shard_of_the_index_has_a_file_of_its_own(spark):
    text = F.repeat(F.concat(F.lit("word"), F.col("id"), F.lit(" ")), 1_500_000).cast("binary")
    shards = ranked_search.stored_shards(spark.range(0, 9, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert shards.count() == shards.select(F.input_file_name()).distinct().count() > 1

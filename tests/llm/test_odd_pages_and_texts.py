"""Pages in unusual forms, very long texts and clashing column names.  All pages and texts are made up."""

import time

import pytest

from tollcast.llm import byte_bpe, line_dedup
from tollcast.llm.html_text import main_text

STORY = "The old mill by the river was built in the spring of a dry year and it is still in use."
LONG = f"{STORY} It has a wheel that was made by hand and is older than the road to the town."
CHINESE = "河边的老磨坊建于一个干旱年份的春天至今仍在使用它的水轮是手工制作的比通往镇上的路还要古老每年都有许多游客前来参观。"
FINNISH = "Vanha mylly joen rannalla rakennettiin kuivan vuoden keväällä ja sitä käytetään yhä tänäkin päivänä ahkerasti kylässä."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<body><form action=/><div><p>{STORY}</p><p>{LONG}</p><label>Name</label><input></div></form>", f"{STORY}\n{LONG}"),
        (f"<article><p>{LONG}</p><p>{STORY}</p></article><form><p>Your address is not shown to the others in the list of the day</p></form>", f"{LONG}\n{STORY}"),
        (f"<body><a name=top><p>{STORY}</p><p>{LONG}</p>", f"{STORY}\n{LONG}"),
        (f"<ul><li><a href=/x>One<li><a href=/y>Two</ul><p>{STORY}</p>", STORY),
        (f"<nav><a href=/>首页</a></nav><div><p>{CHINESE}</p></div><footer>{CHINESE}</footer>", CHINESE),
        (f"<div><a href=/>Koti</a></div><div><p>{FINNISH}</p></div>", FINNISH),
    ],
)
def test_the_text_of_pages_in_unusual_forms(html, text):
    assert main_text(html) == text


def test_deeply_nested_pages_are_read_in_time():
    began = time.process_time()
    assert main_text("<div class=sidebar-wrap>" * 20_000 + f"<p>{STORY}</p>") == STORY
    assert time.process_time() - began < 2


def test_very_long_texts_are_encoded_in_parts_and_decoded_in_slices(monkeypatch):
    ranks = {bytes([b]): b for b in range(256)} | {b"th": 256, b"the": 257, b" the": 258, b" t": 259}
    text = "the  other\n\nthe  end, the\tthe   the " * 40 + "é☃" * 50
    whole = byte_bpe.Codec(ranks).encode([text, "", "the"])
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 7)
    monkeypatch.setattr(byte_bpe, "QUERY_IDS", 11)
    codec = byte_bpe.Codec(ranks)
    assert codec.encode([text, "", "the"]) == whole
    assert codec.decode(whole) == [text.encode(), b"", b"the"]


def test_lines_are_dropped_beside_columns_of_any_name(spark):
    rows = [(i, f"own {i}\nshared", "a", "b", 7) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string, gone string, n_lines long")
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text_hash", "gone", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect())) == [(i, "a", "b", f"own {i}", 2, 1) for i in range(12)]

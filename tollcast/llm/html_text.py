"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass judges each
block alone: menus, forms and other marked parts and blocks made of links are
boilerplate; long blocks with many stop words are text.  The second pass gives
each undecided block, mostly short ones, the label of the nearest decided
neighbour.  Inside an ``article`` or ``main`` element the element's own edges
count as text, so an article of short paragraphs keeps them.

Names such as "sidebar" mark a part, but also the wrapper of a whole page that
has a sidebar, and some sites put every page into one form.  A mark is therefore
void where the element holds an article or most of the running text.

Stop words are known for four languages.  On pages with hardly any of them a long
block with few links is text; where words are not set apart, two characters count
as one.

Each page is handled alone, so the job is one pass over the table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from has have in is it not of on or that the this to was were which with
    als auch auf das dem den der des die ein eine einer für im ist mit nicht sich sie und von werden zu
    au aux avec ce ces dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    al como con de del el en es la las lo los más no para por que se su sus un una y
    """.split()
)
#: Elements whose text is never part of an article, nor shown at all.
HIDDEN = frozenset("head script style noscript template svg iframe object button select textarea label legend".split())
BOILERPLATE = frozenset("nav footer aside menu dialog".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that do not interrupt a block.
INLINE = frozenset(
    """
    a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike
    strong sub sup time tt u var wbr
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark a part as something other than the article.
MARKS = frozenset(
    """
    ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup
    promo promoted promotion related replies reply respond share sharing sidebar social sponsor sponsored subscribe
    toolbar widget
    """.split()
)
#: Marks that say what a part's text is, not where it stands; such parts may hold articles of their own.
OTHER_TEXTS = frozenset(
    """
    ad ads advert advertisement advertising comment comments consent cookie cookies disqus gdpr modal newsletter
    notice popup promo promoted promotion related replies reply respond sponsor sponsored subscribe
    """.split()
)
#: First words of names that tell what a page has or lacks ("with-sidebar", "no-comments").
FEATURES = frozenset("has have hide no not show with without".split())
#: Words of names for the text itself.
CONTENTS = frozenset("article body content entry main page post story".split())
#: Shares of a block's characters in links and of its words that are stop words; words of a long block.
MOST_LINKED = 0.5
LEAST_STOP_WORDS = 0.15
LONG_WORDS = 12
#: With fewer stop words than this among its words a page is in another language.
KNOWN_LANGUAGE = 0.05
#: Letters of scripts that are written without spaces.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
#: Marked elements within each other; deeper ones share the innermost mark.
MOST_MARKS = 32

TEXT, UNDECIDED, OTHER = 1, 0, -1


def count_words(text: str) -> int:
    """Words of a text with single spaces."""
    return text.count(" ") + 1 + (0 if text.isascii() else len(UNSPACED.findall(text)) // 2)


def _stop_words(text: str) -> int:
    return sum(word.strip("!?.,;:*#$%&\"'()") in STOP_WORDS for word in text.lower().split())


@dataclass(eq=False)
class Mark:
    """An element that its names mark as something other than the article."""

    article: int  # number of the article element around it, 0 for none
    other: bool  # all its names say that the text is another one
    weak: bool  # another of its names is one for the text itself
    later: bool  # running text or an article came before it
    void: bool = False
    running: int = 0  # characters of running text in it


def _mark(names: str, article: int, later: bool) -> Mark | None:
    """The mark that an element's class, id and role give it, if any."""
    words = [[word for word in re.split(r"[^a-z]+", name) if word] for name in names.split()]
    words = [name for name in words if name and name[0] not in FEATURES]
    if all(MARKS.isdisjoint(name) for name in words):
        return None
    other = all(name[0] in OTHER_TEXTS for name in words)
    return Mark(article, other, any(CONTENTS.issuperset(name) for name in words), later)


@dataclass
class Block:
    """Text between two block-level tags and where it stands."""

    boilerplate: bool  # by the elements around it
    marks: tuple[Mark, ...]
    article: int  # number of the article element around it, 0 for none
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    def runs(self, text: str) -> bool:
        """Whether its ``text`` is long, with few links, and not in an element for other things."""
        return not self.boilerplate and self.linked <= MOST_LINKED * len(text) and count_words(text) >= LONG_WORDS

    @property
    def marked(self) -> bool:
        return self.boilerplate or any(not mark.void for mark in self.marks)


class _Blocks(HTMLParser):
    """Collects the blocks of a page, however badly its tags are closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, tuple[Mark, ...], int]] = []  # tag, hidden, boilerplate, marks, article
        self.articles = 0
        self.link: int | None = None  # how many elements are around the open link
        self.begun = False  # running text or an article has been read
        self.blocks = [Block(False, (), 0)]

    def _around(self) -> tuple[str, bool, bool, tuple[Mark, ...], int]:
        return self.open[-1] if self.open else ("", False, False, (), 0)

    def _break(self) -> None:
        _, _, boilerplate, marks, article = self._around()
        self.begun = self.begun or self.blocks[-1].runs(self.blocks[-1].text())
        if self.blocks[-1].parts:
            self.blocks.append(Block(boilerplate, marks, article))
        else:
            self.blocks[-1] = Block(boilerplate, marks, article)

    def _free_article(self) -> None:
        """Marks around an article are void, except those of comments and the like after other text.

        An article within an article is a part of it, so marks between the two stay.
        """
        if not any(tag == "article" for tag, *_ in self.open):
            for mark in self._around()[3]:
                mark.void = mark.void or not (mark.other and mark.later)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            if tag == "hr":
                self._break()
            return
        if tag == "body":  # whatever the head left open
            self.open.clear()
        _, hidden, boilerplate, marks, article = self._around()
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        lasting = marks and marks[-1].other and marks[-1].later  # never void, so further marks change nothing
        if not lasting and len(marks) < MOST_MARKS:
            if names and tag not in ("body", "html") and (mark := _mark(names, article, self.begun)):
                if tag not in ARTICLE or (mark.other and mark.later):
                    marks = (*marks, mark)
            if tag == "form":
                marks = (*marks, Mark(article, other=False, weak=False, later=self.begun))
        if tag in ARTICLE:
            self._free_article()
            if not article:
                self.articles += 1
                article = self.articles
        boilerplate = boilerplate or tag in BOILERPLATE or (tag == "header" and not article)
        self.open.append((tag, hidden or tag in HIDDEN, boilerplate, marks, article))
        if tag == "a":  # a link ends where the next anchor starts, and an anchor without a target is none
            self.link = len(self.open) - 1 if any(name == "href" for name, _ in attrs) else None
        if tag not in INLINE:
            self._break()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None:
            return
        if self.link is not None and self.link >= at:
            self.link = None
        self.begun = self.begun or tag in ARTICLE
        del self.open[at:]
        if tag not in INLINE:
            self._break()

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.blocks[-1].parts.append(data)
            if self.link is not None:
                self.blocks[-1].linked += len(data.strip())


def _free_wrappers(blocks: list[tuple[Block, str]]) -> None:
    """Void the marks of elements with most of the running text of their article, or of a page without one."""
    totals: Counter[int] = Counter()
    for block, text in blocks:
        if block.runs(text) and not any(mark.other and not mark.void for mark in block.marks):
            totals[block.article] += len(text)
            for mark in block.marks:
                mark.running += len(text)
    for mark in {mark for block, _ in blocks for mark in block.marks}:
        alone = mark.article or len(totals) == 1
        if alone and not mark.other and 2 * mark.running > totals[mark.article]:
            mark.void = True


def _first_label(block: Block, text: str, known_language: bool) -> int:
    """The label that a block earns alone."""
    if block.linked > MOST_LINKED * len(text):
        return OTHER
    marked = block.marked
    if marked and (block.boilerplate or not all(mark.void or mark.weak for mark in block.marks)):
        return OTHER
    words = count_words(text)
    if words < LONG_WORDS:
        return OTHER if marked else UNDECIDED
    if not known_language or _stop_words(text) >= LEAST_STOP_WORDS * words:
        return TEXT
    return UNDECIDED if block.article and not marked else OTHER


def _settle(blocks: list[tuple[Block, str]], labels: list[int]) -> list[int]:
    """Undecided blocks take the label of the nearest decided one; of two equally near, text only if both are."""

    def sweep(order: range) -> list[tuple[int, int]]:
        """Label and distance of the last decided block before each block, in this order."""
        seen, label, distance, article = [(OTHER, 0)] * len(labels), OTHER, 0, 0
        for i in order:
            if blocks[i][0].article != article:  # an article's edge
                article = blocks[i][0].article
                label, distance = (TEXT, 0) if article else (OTHER, 0)
            distance += 1
            seen[i] = (label, distance)
            # A marked part within an article says nothing about the paragraphs beside it.
            if labels[i] != UNDECIDED and not (article and blocks[i][0].marked):
                label, distance = labels[i], 0
        return seen

    before, after = sweep(range(len(labels))), sweep(range(len(labels) - 1, -1, -1))
    settled = []
    for label, (left, far_left), (right, far_right) in zip(labels, before, after, strict=True):
        nearest = min(left, right) if far_left == far_right else left if far_left < far_right else right
        settled.append(label or nearest)
    return settled


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one per line; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = [(block, text) for block in parser.blocks if (text := block.text())]
    _free_wrappers(blocks)
    running = [text for block, text in blocks if block.runs(text)]
    known = sum(map(_stop_words, running)) >= KNOWN_LANGUAGE * sum(map(count_words, running))
    labels = _settle(blocks, [_first_label(block, text, known) for block, text in blocks])
    return "\n".join(text for (_, text), label in zip(blocks, labels, strict=True) if label == TEXT)


def extract(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with ``out``, the main text, in place of ``html``.

    Null and empty pages have an empty text.  Repeated rows are extracted
    alike; a column that is already called ``out`` is replaced.  Very long pages
    are read whole, in time that grows with their length.
    """
    others = [c for c in pages.columns if c not in (html, out)]
    source = pages.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{html}`").alias(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*others, out])

    return source.mapInArrow(run, source.schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page and its length in characters."""
    found = extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

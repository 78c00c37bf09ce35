"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document becomes a short vector of statistics about its words, symbols,
capitals and repetitions.  Documents that pass the fixed limits are compared
with others of their language and source.  The centre and covariance of each
group are minimum-covariance-determinant estimates: from several starts, the
estimate is refitted to the share of the group nearest to it until it settles,
and the start with the smallest determinant wins, so junk cannot drag the
estimate towards itself.  Each language and the whole table are estimated in the
same way.  The fewer documents a group has, the more its estimate leans on that
of its language, and a language's on the whole table's.  Documents too far away
by Mahalanobis distance are rejected.

Everything runs as DataFrame expressions.  Texts are read once; the groups are
fitted on the statistics alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm.common import BLANKS, UPPER, let, shielded, stored, words
from tollcast.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: Fixed limits: fewest words, and the largest percentage of words in repeated windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

#: The statistics compared within a group, each with the spread that is always
#: tolerated.  It keeps groups of very uniform documents from rejecting ordinary ones.
TOLERATED = {"word_length": 0.6, "symbols": 0.04, "capitals": 0.06, "repeated": 0.12}
#: Largest distance kept, in standard deviations.
MAX_DISTANCE = 5.5
#: An estimate from so many documents weighs as much as that of the wider group.
WIDER_WEIGHT = 100
#: Groups are known by level and peers: the whole table, a language, a source in a language.
GROUP = ["level", "peers"]
WHOLE, LANGUAGE, SOURCE = 0, 1, 2
#: Each start is refitted this often to the nearest share of its group.
REFITS = 3
NEAREST_SHARE = 0.6
_NAMES = list(TOLERATED)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _repeated_words(found: Column) -> Column:
    """Words in windows of three that occur twice or more in the text, each word counted once."""
    places = F.sequence(F.lit(0), F.size(found) - WINDOW_WORDS)
    windows = F.transform(places, lambda i: F.struct(F.xxhash64(*(found[i + k] for k in range(WINDOW_WORDS))).alias("h"), i.alias("i")))

    def positions(ordered: Column) -> Column:
        again = F.filter(
            ordered, lambda w, k: (F.get(ordered, k - 1)["h"] == w["h"]) | (F.get(ordered, k + 1)["h"] == w["h"])
        )
        return F.sort_array(F.transform(again, lambda w: w["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(found) <= WINDOW_WORDS, 0).otherwise(let(let(F.sort_array(windows), positions), covered))


def _word_counts(found: Column) -> Column:
    characters = F.char_length(F.array_join(found, ""))
    return F.struct(F.size(found).alias("n"), characters.alias("characters"), _repeated_words(found).alias("repeated"))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use, each over the whole ``text``; null has none.

    ``word_chars`` are the characters in words, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in windows of
    three that the text repeats.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counts = let(words(F.col("text")), lambda w: _word_counts(w))
    return (
        docs.withColumn("_words", counts)
        .withColumns(
            {
                "n_words": F.col("_words.n").cast("long"),
                "word_chars": F.col("_words.characters").cast("long"),
                "n_symbols": _count(text, SYMBOLS).cast("long"),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": F.col("_words.repeated").cast("long"),
                "n_capitals": _count(text, UPPER).cast("long"),
            }
        )
        .drop("_words")
    )


def _vector() -> dict[str, Column]:
    """The transformed statistics; all are shares or means, so length alone rejects nothing."""
    return {
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbols": F.log1p(F.col("n_symbols") / F.greatest("n_words", F.lit(1))),
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "repeated": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }


def _widening() -> float:
    """How much the covariance of a normal group's nearest share must grow to be that of the group."""
    half = len(_NAMES) // 2  # an even number of statistics has a closed chi-square distribution

    def below(x: float, k: int) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(k))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle, half) < NEAREST_SHARE else (low, middle)
    return NEAREST_SHARE / below(low, half + 1)


def _estimates(moments: DataFrame) -> DataFrame:
    """``centre``, ``covariance``, its ``inverse`` and ``log_det`` from columns ``m{i}`` and ``c{i}_{j}``.

    For the inverse, the tolerated spreads are added to the variances, so there
    always is one.  It is found through the Cholesky factor, column by column.
    """
    size = range(len(_NAMES))
    total = lambda terms: sum(terms, F.lit(0.0))
    found = moments.withColumn("covariance", F.array(*(F.col(f"c{i}_{j}") for i, j in _PAIRS))).withColumns(
        {f"c{i}_{i}": F.greatest(f"c{i}_{i}", F.lit(0.0)) + TOLERATED[name] ** 2 for i, name in enumerate(_NAMES)}
    )
    for j in size:
        found = found.withColumn(f"l{j}_{j}", F.sqrt(F.col(f"c{j}_{j}") - total(F.col(f"l{j}_{k}") ** 2 for k in range(j))))
        for i in range(j + 1, len(_NAMES)):
            rest = F.col(f"c{i}_{j}") - total(F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j))
            found = found.withColumn(f"l{i}_{j}", rest / F.col(f"l{j}_{j}"))
    for i, j in _PAIRS:
        known = F.lit(1.0) if i == j else -total(F.col(f"l{i}_{k}") * F.col(f"r{k}_{j}") for k in range(j, i))
        found = found.withColumn(f"r{i}_{j}", known / F.col(f"l{i}_{i}"))
    inverse = [total(F.col(f"r{k}_{i}") * F.col(f"r{k}_{j}") for k in range(i, len(_NAMES))) for i, j in _PAIRS]
    return found.select(
        *GROUP,
        "start",
        "n",
        F.array(*(F.col(f"m{i}") for i in size)).alias("centre"),
        "covariance",
        F.array(*inverse).alias("inverse"),
        total(F.log(f"l{i}_{i}") for i in size).alias("log_det"),
    )


def _squared_distance() -> Column:
    away = [F.col(name) - F.col("centre")[i] for i, name in enumerate(_NAMES)]
    return sum(
        (F.col("inverse")[n] * away[i] * away[j] * (1 if i == j else 2) for n, (i, j) in enumerate(_PAIRS)), F.lit(0.0)
    )


def _moments(rows: DataFrame, widen: float = 1.0) -> DataFrame:
    """Number, means and covariances of the statistics for each group and start."""
    means = [F.avg(name).alias(f"m{i}") for i, name in enumerate(_NAMES)]
    spreads = [(F.covar_pop(_NAMES[i], _NAMES[j]) * widen).alias(f"c{i}_{j}") for i, j in _PAIRS]
    return rows.groupBy(*GROUP, "start").agg(F.count("*").alias("n"), *means, *spreads)


def _matched(vectors: DataFrame, fitted: DataFrame, keys: list[str]) -> DataFrame:
    """Each row with the estimates of its group; the few wide groups go to the rows, not these to one task each."""
    wide = vectors.where(F.col("level") < SOURCE).join(F.broadcast(fitted.where(F.col("level") < SOURCE)), keys)
    return wide.unionByName(vectors.where(F.col("level") == SOURCE).join(fitted.where(F.col("level") == SOURCE), keys))


def fit_groups(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates for each group of the statistics ``vectors``."""
    quartiles = vectors.groupBy(*GROUP).agg(
        F.count("*").alias("n"), *(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in _NAMES)
    )
    medians = quartiles.select(
        *GROUP,
        F.lit(0).alias("start"),
        "n",
        *(F.col(name)[1].alias(f"m{i}") for i, name in enumerate(_NAMES)),
        *(
            (((F.col(_NAMES[i])[2] - F.col(_NAMES[i])[0]) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}_{j}")
            for i, j in _PAIRS
        ),
    )
    starts = medians.unionByName(_moments(vectors.withColumn("start", F.lit(1))))
    fitted = stored(_estimates(starts), "quality-groups")
    for _ in range(REFITS):
        near = _matched(vectors, fitted, GROUP).select(*GROUP, "start", *_NAMES, _squared_distance().alias("distance"))
        limits = near.groupBy(*GROUP, "start").agg(F.percentile_approx("distance", NEAREST_SHARE, 1000).alias("limit"))
        nearest = _matched(near, limits, [*GROUP, "start"]).where("distance <= limit")
        fitted = stored(_estimates(_moments(nearest, _widening())), "quality-groups")
    best = fitted.groupBy(*GROUP).agg(F.min(F.struct("log_det", "start", "n", "centre", "covariance")).alias("best"))
    return stored(best.select(*GROUP, "best.n", "best.centre", "best.covariance"), "quality-groups")


def _leaning(groups: DataFrame, wider: DataFrame) -> DataFrame:
    """Estimates of ``groups`` drawn towards the ``wider`` group's by the number of documents behind them."""
    own = F.col("n") / (F.col("n") + WIDER_WEIGHT)
    mixed = lambda name: F.zip_with(name, f"wider_{name}", lambda x, y: own * x + (1 - own) * y).alias(name)
    wider = F.broadcast(wider.select("within", F.col("centre").alias("wider_centre"), F.col("covariance").alias("wider_covariance")))
    return groups.join(wider, "within").select("peers", "n", mixed("centre"), mixed("covariance"))


def _keys() -> dict[int, Column]:
    """``peers`` at each level; null is a language or source like any other."""
    return {WHOLE: F.lit(""), LANGUAGE: F.to_json(F.struct("lang")), SOURCE: F.to_json(F.struct("lang", "source"))}


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows of ``with_statistics``.

    Documents that fail the fixed limits are rejected and take no part in the
    fit.  Languages and sources may be null, which is a group like any other.
    Groups of every size are judged by the same rule.  Repeated rows count each
    time and get the same verdict.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(measured.withColumn("base_failed", failed), "quality-statistics")
    keys = _keys()
    levels = F.array(*(F.struct(F.lit(level).alias("level"), key.alias("peers")) for level, key in keys.items()))
    passed = measured.where("not base_failed")
    vectors = stored(passed.select(F.inline(levels), *(c.alias(n) for n, c in _vector().items())), "quality-vectors")
    fitted = fit_groups(vectors)

    def within(level: int, wider: Column) -> DataFrame:
        return fitted.where(F.col("level") == level).withColumn("within", wider)

    whole = within(WHOLE, F.lit(""))
    languages = _leaning(within(LANGUAGE, F.lit("")), whole).withColumn("within", F.col("peers"))
    of_source = F.to_json(F.struct(F.get_json_object("peers", "$.lang").alias("lang")))
    sources = _leaning(within(SOURCE, of_source), languages)
    moments = sources.select(
        F.lit(SOURCE).alias("level"),
        "peers",
        F.lit(0).alias("start"),
        "n",
        *(F.col("centre")[i].alias(f"m{i}") for i in range(len(_NAMES))),
        *(F.col("covariance")[k].alias(f"c{i}_{j}") for k, (i, j) in enumerate(_PAIRS)),
    )
    fitted_sources = stored(_estimates(moments).select("peers", "centre", "inverse"), "quality-groups")
    rows = measured.withColumns({"peers": keys[SOURCE]} | _vector()).join(fitted_sources, "peers", "left")
    distance = F.when(~F.col("base_failed"), F.sqrt(_squared_distance()))
    kept = ~F.col("base_failed") & F.coalesce(distance <= MAX_DISTANCE, F.lit(True))
    return rows.select(*(F.col(f"`{c}`") for c in measured.columns), distance.alias("distance"), kept.alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all columns as they were."""
    renamed, columns = shielded(docs, ("text", "lang", "source"))
    return judge(with_statistics(renamed)).where("kept").select(*columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged = judge(with_statistics(docs).drop("text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")

"""The character tagger: its gradients, its decoding, and the looser forms of personal data that it adds."""

import itertools

import numpy as np
import pytest

from tollcast.llm import char_tagger, personal_data
from tollcast.llm.char_tagger import CharTagger

WORDS = "river stone bridge water engine motor wheel road bread salt oven flour violin drum choir song at dot look meet".split()


def test_gradients_match_finite_differences():
    draw = np.random.default_rng(3)
    tagger = CharTagger(3)
    tagger.weights["move"] = draw.normal(0, 1, (3, 3))
    codes, tags = draw.integers(97, 103, (7, 4)), draw.integers(0, 3, (7, 4))
    _, slopes = tagger._slopes(codes, tags)
    assert slopes.keys() == tagger.weights.keys()
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for change in (1e-5, -2e-5):
            tagger.weights[name][at] += change
            losses.append(tagger._slopes(codes, tags)[0])
        tagger.weights[name][at] += 1e-5
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4), name


def test_tags_are_the_best_of_all_paths():
    draw = np.random.default_rng(4)
    codes = draw.integers(97, 123, (40, 5)).astype(np.uint8)
    for lead in (0, 1, 3):  # how far tag 0 leads, from never to nearly always
        tagger = CharTagger(3)
        tagger.weights["move"] = draw.normal(0, 1, (3, 3))
        tagger.weights["out_bias"][0] = lead
        scores = tagger._scores(codes.T.astype(np.int64))[0]
        paths = np.array(list(itertools.product(range(3), repeat=5)))
        moves = tagger.weights["move"][paths[:, :-1], paths[:, 1:]].sum(axis=1)
        totals = np.array([scores[np.arange(5), window, :][np.arange(5)[None], paths].sum(axis=1) + moves for window in range(40)])
        assert (tagger.tag(codes) == paths[totals.argmax(axis=1)]).all()


def test_tags_of_a_text_do_not_depend_on_its_neighbours():
    tagger = CharTagger(3)
    long = "ab1 " * 3 * char_tagger.WINDOW
    alone = [tagger.spans([text])[0] for text in (long, "", "x", long[:500])]
    assert tagger.spans([long, "", "x", long[:500]]) == alone
    assert tagger.spans([]) == [] and all(0 <= a < b <= len(long) for _, a, b in alone[0])


@pytest.fixture(scope="module")
def tagger(spark):
    """Trained on made-up texts that hold only well-formed, made-up addresses and numbers."""
    draw = np.random.default_rng(0)

    def some(n):
        return " ".join(draw.choice(WORDS, n))

    def text(i):
        a, b, c, d = draw.integers(1, 255, 4)
        data = (
            f"{draw.choice(WORDS)}.{draw.choice(WORDS)}@{draw.choice(WORDS)}.org",
            f"{a}.{b}.{c}.{d}",
            draw.choice(["4111 1111 1111 1111", "5500-0000-0000-0004", "4012888888881881"]),
            f"+49 30 {draw.integers(10**6, 10**7)}",
            f"{a} of {b},{c}00",
        )[i % 5]
        return f"{some(draw.integers(0, 40))} {data} {some(draw.integers(0, 40))}"

    rows = [(i, text(i)) for i in range(400)] + [(None, None), (1, "")]
    return personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))


def added(tagger, text):
    spans = personal_data._added(text, personal_data.rule_spans(text), tagger.spans([text])[0])
    return [(personal_data.KINDS[k], text[a:b]) for k, a, b in spans]


@pytest.mark.parametrize(
    ("kind", "found"),
    [
        ("email", "stone.song (at) river (dot) org"),
        ("email", "choir [at] water [dot] org"),
        ("ip", "10[.]20[.]30[.]40"),
        ("card", "4111.1111.1111.1111"),
        ("phone", "0049 30 1234567"),
        ("phone", "(030) 123-4567"),
    ],
)
def test_looser_forms_are_found_anywhere_in_a_text(tagger, kind, found):
    assert personal_data.rule_spans(found) == []
    for before in (3, 300):
        text = f"{' '.join(WORDS[:12] * before)} {found}, {' '.join(WORDS[:14])}"
        assert added(tagger, text) == [(kind, found)]


def test_a_card_behind_another_number_is_found(tagger):
    assert added(tagger, "engine road 12 4111 1111 1111 1111 salt") == [("card", "4111 1111 1111 1111")]


def test_plain_texts_and_other_numbers_stay_clean(tagger):
    for text in (" ".join(WORDS * 30), "look at the bridge. dot the road at 10.30 or 2024-01-02", "x" * 20_000, "1 " * 5_000, "a." * 50_000, ""):
        assert added(tagger, text) == []

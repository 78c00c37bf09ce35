"""A hidden Markov language model over words.

A text is its words in lower case and one end mark.  Latent states follow each
other as a Markov chain, and each state emits every word of the corpus with a
probability of its own, so the model grows with the vocabulary.

The arithmetic here works on blocks of documents with numpy; ``hmm_scoring``
runs it over a corpus with Spark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh64_intdigest

STATES = 4
#: Long documents are worked on in pieces of so many tokens at once; the result is that of whole documents.
PIECE_TOKENS = 1024


@dataclass
class Encoded:
    """Documents as token numbers of a vocabulary of their own; token 0 ends a document."""

    tokens: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def encode(texts: Iterable[bytes]) -> Encoded:
    """Number the words of a block of UTF-8 texts, A-Z in lower case."""
    numbers: defaultdict[bytes | None, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[None]  # the end mark is number 0
    tokens, lengths = [], []
    for text in texts:
        words = text.lower().split()
        found = np.zeros(len(words) + 1, dtype=np.int32)
        found[:-1] = np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words))
        tokens.append(found)
        lengths.append(len(found))
    words = [word for word in numbers if word is not None]
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)
    return Encoded(
        np.concatenate([*tokens, np.empty(0, np.int32)]),
        np.array(lengths, dtype=np.int32),
        np.append(0, hashes),
    )


def first_shares(hashes: np.ndarray, states: int = STATES) -> np.ndarray:
    """How each word's count is first dealt to the states: at random by its hash, so the same in every run."""
    mixed = hashes.view(np.uint64)[:, None] + np.arange(1, states + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    tilt = 0.1 - np.log(((mixed >> np.uint64(11)) + 0.5) / 2.0**53)
    return tilt / tilt.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Hmm:
    """``start[i]``, ``move[i, j]`` and ``emit[word, i]``, all probabilities; ``emit`` holds one block's words."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass(frozen=True)
class Chain:
    """The part of the model that is the same for all words: starts, moves and each state's share of the tokens."""

    start: np.ndarray
    move: np.ndarray
    share: np.ndarray

    @staticmethod
    def initial(tokens: np.ndarray) -> Chain:
        """States that stay as they are, from the ``tokens`` first dealt to each."""
        states = len(tokens)
        stay = np.full((states, states), 0.05 / (states - 1))
        np.fill_diagonal(stay, 0.95)
        return Chain(np.full(states, 1 / states), stay, (tokens + 1e-3) / (tokens + 1e-3).sum())

    @staticmethod
    def from_counts(counts: np.ndarray) -> Chain:
        """Next chain from summed counts: a row for each state moved from, the starts, and the tokens of each state."""
        move, start, tokens = counts[:-2] + 1e-3, counts[-2] + 1e-3, counts[-1] + 1e-3
        return Chain(start / start.sum(), move / move.sum(axis=1, keepdims=True), tokens / tokens.sum())

    def over(self, expected: np.ndarray, size: int) -> Hmm:
        """The model of a block whose words have these ``expected`` counts in each state.

        ``size`` is the number of training tokens and of different words, plus
        one.  Counts are smoothed by one, dealt to the states by their shares,
        so all states together emit a word as often as plain smoothed counts do.
        """
        return Hmm(self.start, self.move, (expected / self.share + 1) / size)


class _Pieces:
    """Documents cut into pieces that are worked on side by side, longest piece first.

    For each piece, a small matrix says how it carries the state before it to
    the state at its end.  Chained along a document, the matrices tell every
    piece the states that the tokens before it (``entry``) and after it
    (``exit``) imply, so nothing restarts at a cut.
    """

    def __init__(self, model: Hmm, tokens: np.ndarray, lengths: np.ndarray):
        self.model, self.tokens = model, tokens
        per = -(-lengths // PIECE_TOKENS)
        rank = np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
        size = np.minimum(np.repeat(lengths, per) - rank * PIECE_TOKENS, PIECE_TOKENS)
        order = np.argsort(-size, kind="stable")
        self.document = np.repeat(np.arange(len(lengths)), per)[order]
        self.rank = rank[order]
        self.first = (np.repeat(np.cumsum(lengths) - lengths, per) + rank * PIECE_TOKENS)[order]
        #: How many pieces are left at each step.
        self.alive = np.cumsum(np.bincount(size, minlength=1)[::-1])[::-1][1:]
        self.emitted = [model.emit[tokens[self.first[:left] + step]] for step, left in enumerate(self.alive)]
        self._chain(per, order)

    def _chain(self, per: np.ndarray, order: np.ndarray) -> None:
        states = len(self.model.start)
        self.entry = np.tile(self.model.start, (len(order), 1))
        self.exit = np.ones((len(order), states))
        #: The state at the end of the piece before; zero where a document begins.
        self.prior = np.zeros((len(order), states))
        cut = np.flatnonzero(per[self.document] > 1)
        if not len(cut):
            return
        carry = np.zeros((len(order), states, states))
        for step, left in enumerate(self.alive):
            rows = cut[: np.searchsorted(cut, left)]
            ahead = np.eye(states) if step == 0 else carry[rows] @ self.model.move
            moved = ahead * self.emitted[step][rows][:, None, :]
            carry[rows] = moved / moved.max(axis=(1, 2), keepdims=True)
        place = np.argsort(order)
        ranks = range(1, int(per.max()))
        at = {rank: np.flatnonzero(self.rank == rank) for rank in ranks}
        before = {rank: place[order[rows] - 1] for rank, rows in at.items()}
        for rank in ranks:
            ended = np.einsum("ps,pst->pt", self.entry[before[rank]], carry[before[rank]])
            self.prior[at[rank]] = ended / ended.sum(axis=1, keepdims=True)
            self.entry[at[rank]] = self.prior[at[rank]] @ self.model.move
        for rank in reversed(ranks):
            implied = np.einsum("pst,pt->ps", carry[at[rank]], self.exit[at[rank]]) @ self.model.move.T
            self.exit[before[rank]] = implied / implied.sum(axis=1, keepdims=True)

    def forward(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each step, the scaled state of every piece that is left, and its scale."""
        state = self.entry
        for step, left in enumerate(self.alive):
            state = (state if step == 0 else state[:left] @ self.model.move) * self.emitted[step]
            scale = state.sum(axis=1, keepdims=True)
            state = state / scale
            yield state, scale


def log_likelihood(model: Hmm, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each whole document's tokens, by the scaled forward recursion."""
    pieces = _Pieces(model, tokens, lengths)
    total = np.zeros(len(pieces.document))
    for _, scale in pieces.forward():
        total[: len(scale)] += np.log(scale[:, 0])
    return np.bincount(pieces.document, weights=total, minlength=len(lengths))


def expected_counts(model: Hmm, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of one block of whole documents: a row for each word, each state moved from, and the start."""
    states = len(model.start)
    counts = np.zeros((len(model.emit) + states + 1, states))
    if not len(tokens):
        return counts
    pieces = _Pieces(model, tokens, lengths)
    forward, scales = zip(*pieces.forward())
    moves, backward = np.zeros((states, states)), np.empty((0, states))
    seen, shares = [], []
    for step in range(len(forward) - 1, -1, -1):
        ending = slice(len(backward), len(forward[step]))
        implied = pieces.exit[ending] / (forward[step][ending] * pieces.exit[ending]).sum(axis=1, keepdims=True)
        backward = np.concatenate([backward, implied])
        seen.append(tokens[pieces.first[: len(backward)] + step])
        shares.append(forward[step] * backward)
        ahead = pieces.emitted[step] * backward / scales[step]
        moves += (forward[step - 1][: len(ahead)] if step else pieces.prior).T @ ahead
        backward = ahead @ model.move.T
    seen_all, shares_all = np.concatenate(seen), np.concatenate(shares)
    for state in range(states):
        counts[: len(model.emit), state] = np.bincount(seen_all, weights=shares_all[:, state], minlength=len(model.emit))
    counts[len(model.emit) : -1] = moves * model.move
    counts[-1] = shares[-1][pieces.rank == 0].sum(axis=0)
    return counts

"""The hidden Markov model's arithmetic against sums over all state paths."""

import itertools

import numpy as np
import pytest

from tollcast.llm import hmm_model


def _paths(model, tokens):
    """Each path of states through one document, with its probability."""
    for path in itertools.product(range(len(model.start)), repeat=len(tokens)):
        p = model.start[path[0]] * model.emit[tokens[0], path[0]]
        for before, state, token in zip(path, path[1:], tokens[1:]):
            p *= model.move[before, state] * model.emit[token, state]
        yield path, p


@pytest.fixture(params=[2, 3, 256])
def piece(request, monkeypatch):
    monkeypatch.setattr(hmm_model, "PIECE_TOKENS", request.param)


def test_likelihood_and_counts_sum_over_all_state_paths(piece):
    pick = np.random.default_rng(4)
    states, words = 3, 5
    normal = lambda x: x / x.sum(axis=-1, keepdims=True)
    model = hmm_model.Hmm(normal(pick.random(states)), normal(pick.random((states, states)) ** 3), pick.random((words, states)))
    documents = [pick.integers(0, words, n) for n in (1, 7, 2, 6, 3, 1, 4)]
    tokens, lengths = np.concatenate(documents), np.array([len(d) for d in documents])

    expected = np.zeros((words + states + 1, states))
    likelihood = []
    for document in documents:
        paths = list(_paths(model, document))
        total = sum(p for _, p in paths)
        likelihood.append(np.log(total))
        for path, p in paths:
            expected[-1, path[0]] += p / total
            for token, state in zip(document, path):
                expected[token, state] += p / total
            for before, state in zip(path, path[1:]):
                expected[words + before, state] += p / total
    assert np.allclose(hmm_model.log_likelihood(model, tokens, lengths), likelihood)
    assert np.allclose(hmm_model.expected_counts(model, tokens, lengths), expected)


def test_long_documents_are_worked_on_without_underflow():
    pick = np.random.default_rng(1)
    model = hmm_model.Hmm(np.full(4, 0.25), np.full((4, 4), 0.05) + 0.8 * np.eye(4), pick.random((50, 4)) / 1e6)
    tokens, lengths = pick.integers(0, 50, 60_000), np.array([50_000, 9_999, 1])
    counts = hmm_model.expected_counts(model, tokens, lengths)
    assert np.isfinite(hmm_model.log_likelihood(model, tokens, lengths)).all()
    assert np.isclose(counts[:50].sum(), 60_000) and np.isclose(counts[50:-1].sum(), 60_000 - 3) and np.isclose(counts[-1].sum(), 3)

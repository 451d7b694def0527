"""The hidden Markov model against sums over all state sequences, and held-out gain over word frequencies."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from barlytics.llm import markov_model as M

SCHEMA = "doc_id long, text string, train boolean, word string, chunk int"


def test_recursions_equal_sums_over_all_paths():
    rng = np.random.default_rng(5)
    lengths = np.array([2, 5, 1, 5, 3])
    first, move = np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]])
    chance = rng.random((lengths.sum(), 2))
    source, owner, active = M.layout(lengths)
    state, scale = M.forward(chance[source], active, first, move)
    whole, moves = M.expected(chance[source], active, first, move)
    assert np.allclose(state.sum(axis=1), 1) and np.allclose(whole.sum(axis=1), 1)

    total, seen, moved = np.zeros(len(lengths)), np.zeros((lengths.sum(), 2)), np.zeros((3, 2))
    for d, n in enumerate(lengths):
        at = lengths[:d].sum()
        odds = {}
        for path in itertools.product(range(2), repeat=int(n)):
            steps = [first[path[0]], *(move[a, b] for a, b in zip(path, path[1:]))]
            odds[path] = math.prod(steps) * math.prod(chance[at + t, k] for t, k in enumerate(path))
        total[d] = sum(odds.values())
        for path, p in odds.items():
            moved[2, path[0]] += p / total[d]
            for t, k in enumerate(path):
                seen[at + t, k] += p / total[d]
            for a, b in zip(path, path[1:]):
                moved[a, b] += p / total[d]
    assert np.allclose(np.bincount(owner, weights=np.log(scale)), np.log(total))
    assert np.allclose(whole, seen[source]) and np.allclose(moves, moved)


def test_preferences_keep_probabilities():
    tokens, words = np.array([5, 3, 0, 2]), np.array([2, 1, 0, 2])
    counts = np.array([[4.0, 1.0, 0.0], [0.5, 2.5, 0.0], [0.0, 0.0, 0.0], [2.0, 0.0, 0.0]])
    total = tokens.sum() + words.sum() + 1
    chances = M.preference(counts, tokens, words) * ((tokens + words) / total)[:, None]
    assert np.allclose(chances.sum(axis=0) + 1 / total, 1)


@pytest.fixture(scope="module")
def texts():
    """Invented texts in two made-up languages, with odd ones among them."""
    rng = random.Random(6)
    languages = [["ba", "be", "Bi", "bo,", "bu."], ["ka", "ke", "ki", "ko", "ku"]]
    plain = [" ".join(rng.choices(languages[i % 2], k=rng.randrange(1, 60))) for i in range(120)]
    return [*plain, None, "", " \n\t ", "never seen \x1c words", "ba " * 20_000, plain[0], plain[0]]


def test_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(M, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(M, "HELD_TOKENS", 300)
    rows = [(i, t, None if i == 120 else i % 5 != 2, "extra", 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in M.score_texts(spark.createDataFrame(rows, SCHEMA).repartition(4), states=3).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    seen = Counter(w for i, words in enumerate(tokens) if rows[i][2] for w in words)
    total = sum(seen.values())
    assert len(got) == len(texts)
    for i, words in enumerate(tokens):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert (got[i].train, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (bool(rows[i][2]), len(words), sum(w in seen for w in words), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    held_out = [got[i] for i in range(120) if not got[i].train]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_nothing_to_learn_or_score(spark):
    rows = M.score_texts(spark.createDataFrame([(1, "a b", False, None, None), (None, None, None, None, None)], SCHEMA)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows} == {(1, 3, 0, 0, 0.0, 0.0), (None, 1, 0, 0, 0.0, 0.0)}
    assert M.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0

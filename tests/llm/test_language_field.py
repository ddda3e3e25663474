"""The language field against trying all labelings, and on long texts that switch languages."""

from itertools import product

import numpy as np
import pyarrow as pa

from tavola.llm import language


def test_forward_backward_equals_all_labelings():
    draw = np.random.default_rng(2)
    evidence, change = draw.random((5, 3)) + 0.1, draw.random((3, 3)) + 0.1
    found, pairs = language.forward_backward(evidence, np.array([0]), np.array([5]), change)
    likely, seen, total = np.zeros((5, 3)), np.zeros((3, 3)), 0.0
    for labels in product(range(3), repeat=5):
        p = np.prod([evidence[i, x] for i, x in enumerate(labels)])
        p *= np.prod([change[a, b] for a, b in zip(labels, labels[1:])])
        total += p
        for i, x in enumerate(labels):
            likely[i, x] += p
        for a, b in zip(labels, labels[1:]):
            seen[a, b] += p
    assert np.allclose(found, likely / total) and np.allclose(pairs, seen / total)


def test_long_text_in_two_languages():
    # Made-up languages with words of their own, and words that both have.
    one = " ".join(f"aba{'xyz'[i % 3]}ab" for i in range(60))
    two = " ".join(f"oko{'xyz'[i % 3]}ko" for i in range(60))
    model = language.train([one, two] * 20, ["aa", "oo"] * 20, steps=60)
    text = " ".join([one] * 60 + [two] * 40)
    best, score = model.label(pa.array([text, one, None]))
    assert model.languages[best[0]] == "aa" and abs(score[0] - 0.6) < 0.02
    assert score[1] > 0.95 and score[2] == 0

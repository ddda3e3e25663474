"""Memory that labelling takes in a task."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tavola.llm.language import WEIGHTS, Model


def test_labelling_takes_little_more_room_than_the_words():
    """The texts are made up for the test: 1.8 MB in short words."""
    model = Model(["de", "en", "es", "fr"], np.zeros((WEIGHTS, 4), np.float32),
                  np.zeros((4, 4), np.float32))
    texts = pa.array(["some words that any text might have " * 100] * 500)
    tracemalloc.start()
    best, score = model.label(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == len(score) == 500
    assert np.allclose(score, 0.25)
    assert peak < 40 * texts.nbytes, f"{peak / texts.nbytes:.0f} bytes for each byte of text"

"""Ordered suffixes find the same repeated passages as a dictionary of all passages."""

from collections import Counter

import numpy as np
import pytest

from pubweave.llm import repeated_passages, suffix_order
from pubweave.llm.text_bytes import Texts


@pytest.mark.parametrize("letters, length", [(1, 40), (2, 64), (4, 33), (200, 200)])
def test_repeated_starts_like_a_dictionary(letters, length):
    rng = np.random.default_rng(letters)
    shared = [rng.integers(0, letters, 300).astype(np.uint8) for _ in range(3)]
    parts = [x for i in range(40) for x in (rng.integers(0, letters, rng.integers(1, 90)).astype(np.uint8), shared[i % 3][i : 290 - i])]
    data = np.concatenate(parts)
    starts = np.arange(0, len(data) - length + 1)[rng.random(len(data) - length + 1) < 0.8]
    seen = Counter(data[s : s + length].tobytes() for s in starts)
    assert suffix_order.repeated_starts(data, starts, length).tolist() == [seen[data[s : s + length].tobytes()] > 1 for s in starts]


def test_pieces_hold_every_passage_once_and_equal_ones_share_a_gram(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 700)  # so that texts are cut between blocks
    rng = np.random.default_rng(1)
    same = rng.integers(0, 3, 500)
    texts = [rng.integers(0, 3, 900), same, np.zeros(0), np.append(rng.integers(0, 3, 77), same), np.zeros(450), rng.integers(0, 3, 199)]
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    data = np.concatenate(texts).astype(np.uint8)
    grams, starts = {}, []
    for first, last, gram, _ in zip(*repeated_passages.all_pieces(Texts(0, data, bounds), 200)):
        for s in range(first, last + 1):
            starts.append(s)
            assert grams.setdefault(data[s : s + 200].tobytes(), gram) == gram
    assert starts == [s for a, b in zip(bounds, bounds[1:]) for s in range(a, b - 199)]

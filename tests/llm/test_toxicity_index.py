"""The block-max index of labelled examples against comparing a text with all of them, on made-up vectors."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import toxicity


def _vectors(rnd, n, n_terms):
    """Sparse unit vectors; most are ruled by one of a few terms, as texts with insults are."""
    for _ in range(n):
        terms = np.unique(np.r_[rnd.integers(0, 20), 20 + rnd.zipf(1.3, 40) % (n_terms - 20)])
        weights = rnd.random(len(terms)) * np.where(terms < 20, 5, 0.3)
        yield terms, weights / np.linalg.norm(weights)


@pytest.mark.parametrize("rows", [0, 5, 3000])
def test_neighbours_equal_an_exhaustive_search(rows):
    rnd = np.random.default_rng(4)
    vectors = [*_vectors(rnd, rows, 2000)]
    vectors += vectors[:20]  # ties
    queries = [*_vectors(rnd, 200, 2000), (np.zeros(0, int), np.zeros(0))]
    dense = np.zeros((len(vectors), 2000))
    for n, (terms, weights) in enumerate(vectors):
        dense[n, terms] = weights
    found, visited = toxicity.CosineIndex(vectors, 2000).nearest(queries, 15)
    assert len(found) == len(queries)
    for (terms, weights), (near, cosines) in zip(queries, found):
        exact = np.round(dense[:, terms] @ weights, toxicity.DECIMALS)
        order = np.lexsort((np.arange(len(exact)), -exact))[:15]
        order = order[exact[order] > 0]
        assert near.tolist() == order.tolist() and np.allclose(cosines, exact[order])
    assert rows < 3000 or visited < 0.5


def test_terms_of_many_texts_equal_a_word_by_word_lookup():
    """Made-up words of several scripts, cut at anything but a letter."""
    rnd = np.random.default_rng(5)
    letters = [*"abcdeéßµ²", *"жд語", *"AÉİ"]
    words = ["".join(rnd.choice(letters[: rnd.choice([5, 9, 15])], rnd.integers(1, 12))) for _ in range(3000)]
    known = {stem for word in words[:1500] for stem in toxicity.stems(word.lower()) if stem.isalnum()}
    numbers = {stem: int(n) for stem, n in zip(sorted(known), rnd.integers(0, len(known), len(known)))}
    texts = ["".join(word + str(rnd.choice([" ", "_", "7", "\xa0", ", "])) for word in rnd.choice(words, n)) for n in [0, 1, *rnd.integers(0, 40, 300), 0]]

    def expected(text):
        held = Counter()
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            stem = next((s for s in reversed(toxicity.stems(word)) if s in numbers), None)
            held.update([] if stem is None else [numbers[stem]])
        return sorted(held.items())

    found = [[*zip(terms.tolist(), n.tolist())] for terms, n in toxicity.Terms(numbers).count(texts)]
    assert found == [expected(text) for text in texts]
    assert all(len(terms) == 0 for terms, _ in toxicity.Terms({}).count(texts))

"""Spelling variants against comparing all words, on words invented for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starmart.llm import spelling

DOCS = "doc_id bigint, text string, word string"


def _edits(word, letters):
    """Everything that one inserted, deleted or replaced letter makes of a word."""
    cuts = [(word[:n], word[n:]) for n in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1)}
    return made - {word}


@pytest.mark.parametrize("dictionary_grams", [20_000, 40])  # nearly all grams are frequent, or few
def test_variants_equal_comparing_all_words(spark, monkeypatch, dictionary_grams):
    monkeypatch.setattr(spelling, "DICTIONARY_GRAMS", dictionary_grams)
    rnd = random.Random(1)
    syllables = ["an", "be", "ti", "on", "é", "ser", "u", "ß", "ment"]
    words = ["".join(rnd.choices(syllables, k=rnd.randint(2, 6))) for _ in range(400)]
    words += [w[:n] + rnd.choice(["", "x", w[n : n + 1] * 2]) + w[n + 1 :] for w in words for n in [rnd.randrange(len(w))]]
    texts = [" ".join(rnd.choices(words, weights=[9] * 400 + [1] * 400, k=500)) + " ÀB1" for _ in range(60)]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate([*texts, texts[0].upper(), None, "", "a" * 5000])], DOCS)
    counts = Counter(w for t in docs.toPandas()["text"] for w in spelling._RUN.findall("".join(c.lower() if c.isascii() else c for c in t or "")))
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters = sorted(set("".join(known)))
    near = {w: [x for x in _edits(w, letters) if x in known] for w in known}
    best = {w: min(xs, key=lambda x: (-known[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if known[x] >= 5 * known[w]}
    assert len(form) > 20

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_no_words_no_variants(spark):
    for rows in ([], [(1, None, None), (2, "12 ...", "x")]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, DOCS)).count() == 0


def test_forms_are_followed_to_the_end(spark):
    chain = spark.createDataFrame([(f"w{n}", f"w{n + 1}") for n in range(11)], "word string, form string")
    assert {tuple(r) for r in spelling.last_forms(chain).collect()} == {(f"w{n}", "w11") for n in range(11)}

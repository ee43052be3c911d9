"""Groups of words that are spelling variants of each other.

Two words are near if they differ by one inserted, deleted or replaced letter.  To find such
pairs without comparing all words, each word is cut into grams of variable length: at every
letter starts the shortest gram that is rare among all words.  One edit damages only the grams
that cover its place, so a word needs to be looked up by few of its grams: one more than an edit
can damage, the rarest ones.  Words that share such a gram at the same place are then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import staged

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
DOMINANCE = 5  # a word's form occurs at least so many times as often
GRAM_LETTERS = range(2, 9)
DICTIONARY_GRAMS = 20_000  # bounds the frequent grams of each length
COUNTED_AT_ONCE = 1_000_000  # distinct words or grams that a task counts before it passes them on

_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def _in_parts(counts: Counter, column: str, all_of_it: bool = False) -> Iterator[pd.DataFrame]:
    """The counts as rows, once there are many or at the end."""
    if counts and (all_of_it or len(counts) > COUNTED_AT_ONCE):
        yield pd.DataFrame({column: list(counts), "n": list(counts.values())})
        counts.clear()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in ``docs(text)``.

    Only A-Z become lower case.  Null texts have no words.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update(_RUN.findall((text or "").encode().lower().decode()))
                yield from _in_parts(counts, "word")
        yield from _in_parts(counts, "word", all_of_it=True)

    return (
        docs.select(F.col("text").cast("string"))
        .mapInPandas(count, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams of two to eight letters that are frequent among ``words(word)``, with their counts.

    At most ``DICTIONARY_GRAMS`` of each length can reach the threshold, as it is that part of all letters.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for frame in frames:
            for word in frame["word"]:
                counts.update(word[i : i + n] for n in GRAM_LETTERS for i in range(len(word) - n + 1))
                yield from _in_parts(counts, "gram")
        yield from _in_parts(counts, "gram", all_of_it=True)

    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    grams = words.select("word").mapInPandas(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    found = grams.where(F.col("n") > letters / DICTIONARY_GRAMS).toArrow()
    return dict(zip(found["gram"].to_pylist(), found["n"].to_pylist()))


def lookup_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """The rarest grams of a word and where they start, one more than a single edit can damage.

    A gram of ``longest`` letters ends even if it is frequent; one that meets the word's end is marked by ``$``.
    """
    grams, covering = [], [0] * len(word)
    for start in range(len(word) - GRAM_LETTERS[0] + 1):
        stop = start + GRAM_LETTERS[0]
        while stop - start < longest and stop <= len(word) and word[start:stop] in frequent:
            stop += 1
        for place in range(start, min(stop, len(word))):
            covering[place] += 1
        gram = word[start:stop]
        grams.append((frequent.get(gram, 0), gram + "$" * (stop > len(word)), start))
    return [(gram, start) for _, gram, start in sorted(grams)[: max(covering) + 1]]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of distinct ``words(word)`` that one edit turns into each other, each pair once.

    Takes words of at least four letters.  Words of n letters are compared with each other and with those of
    n + 1 letters by grams of at most n / 2 letters, since one edit leaves that much of a word whole.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for word in frame["word"]:
                n = len(word)
                for letters in (n, n - 1):
                    for gram, start in lookup_grams(word, shared.value, min(letters // 2, GRAM_LETTERS[-1])):
                        rows.append((letters, gram, start, word))
                        if letters < n and start:  # a letter before the gram may be the additional one
                            rows.append((letters, gram, start - 1, word))
            yield pd.DataFrame(rows, columns=["letters", "gram", "start", "word"])

    entries = staged(words.select("word").mapInPandas(index, "letters int, gram string, start int, word string"), "gram_lists")
    shorter = entries.where(F.length("word") == F.col("letters")).withColumnRenamed("word", "a")
    other = entries.withColumnRenamed("word", "b")
    return (
        shorter.join(other, ["letters", "gram", "start"])
        .where(((F.length("b") > F.col("letters")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
        .select("a", "b")
        .distinct()
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: where following the forms ends.

    Every step doubles how far each word has followed them.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        reached = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """Find the usual spelling of every word in ``docs(text)``.

    Words are runs of Latin letters with at least ``least_letters`` (four or more) letters and
    ``least_occurrences``.  Returns ``word``, its ``form`` (the most frequent near word, ties to
    the first in code-point order, if ``DOMINANCE`` times as frequent; else null), ``root``
    (where following the forms ends, the word itself without one), ``n``, ``n_near`` (near words)
    and ``form_n``.  Null and empty texts have no words, repeated rows count each, other columns
    are ignored, and no rows give no words.
    """
    if least_letters < 4:
        raise ValueError("shorter words have no gram that outlasts every edit")
    frequent = (F.length("word") >= least_letters) & (F.col("n") >= least_occurrences)
    words = staged(word_counts(docs).where(frequent), "words")
    pairs = staged(near_words(words), "near_words")
    near = pairs.unionByName(pairs.selectExpr("b as a", "a as b")).join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form"))).alias("best")
    )
    chosen = F.when(-F.col("best.less") >= DOMINANCE * F.col("n"), F.struct(F.col("best.form"), (-F.col("best.less")).alias("n")))
    found = staged(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen["form"].alias("form"), chosen["n"].alias("form_n")
        ),
        "word_forms",
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

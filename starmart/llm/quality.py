"""Quality scores by regularised quadratic discriminant analysis.

Every text becomes a short vector of statistics, such as its share of letters or of repeated
lines, transformed to be closer to normally distributed.  Labelled texts of either class give a
mean and a covariance matrix, which is shrunk towards a diagonal one.  A text's score compares
its log densities under both classes.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.staging import staged
from starmart.llm.toxicity import held_out
from starmart.sources.tables import read_table

GOOD_FROM = 0.3  # score from which a text counts as good
SMOOTHING = 10  # added below every share, so that short texts have no extreme ones
LEAST_VARIANCE = 1e-4  # keeps statistics that never vary from deciding alone

STATISTICS = (
    "words", "word_length", "distinct_words", "lines",  # logarithms
    "commonest_word", "repeated_next", "repeated_lines", "capitals", "digits", "punctuation", "symbols",  # shares
)
_CAPITAL, _LETTER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
_MEASURED = [_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL]
_SENTENCE_MARKS = set(".,;:!?¿¡'\"-()«»‘’“”„–—…")
_KINDS = {"Lu": _CAPITAL, "Lt": _CAPITAL, "L": _LETTER, "M": _LETTER, "N": _DIGIT, "Z": _SPACE, "C": _SPACE, "P": _SYMBOL, "S": _SYMBOL}


@lru_cache(maxsize=1)
def _kind_of_characters() -> np.ndarray:
    """Kind of every code point."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = (_KINDS[c] if c in _KINDS else _KINDS[c[0]] for c in categories)
    table = np.fromiter(kinds, np.uint8, sys.maxunicode + 1)
    table[list(map(ord, _SENTENCE_MARKS))] = _PUNCTUATION
    return table


def statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for a whole text, transformed; all zero for one without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(_kind_of_characters()[codes], minlength=6)
    seen = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    visible = len(codes) - kinds[_SPACE]
    parts = [max(seen.values()) - 1, sum(map(eq, words, words[1:])), len(lines) - len(set(lines)), *kinds[_MEASURED]]
    wholes = [len(words), len(words), len(lines), *[visible] * len(_MEASURED)]
    shares = np.array(parts) / (np.array(wholes) + SMOOTHING)
    return [*np.log1p([len(words), visible / len(words), len(seen), len(lines)]).tolist(), *np.arcsin(np.sqrt(shares)).tolist()]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every row of ``docs(doc_id, text)``; a null text counts as empty."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t or "") for t in texts], dtype=object)

    return docs.select("doc_id", measure(F.col("text").cast("string")).alias("statistics"))


@dataclass
class QualityModel:
    """Normal densities of bad and good texts; ``factors`` are inverted Cholesky factors."""

    means: np.ndarray
    factors: np.ndarray
    log_weights: np.ndarray  # log prior less half the log determinant

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of each row of statistics to belong to a good text."""
        distance = [(((values - mean) @ factor.T) ** 2).sum(axis=1) for mean, factor in zip(self.means, self.factors)]
        bad, good = (weight - d / 2 for weight, d in zip(self.log_weights, distance))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_quality(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels(doc_id, quality)`` of documents with ``text_statistics``.

    All labelled documents count; rows with a null id or label teach nothing.  A class with
    ``n`` documents keeps ``n / (n + number of statistics)`` of its own covariance, and the rest
    is the mean variance of both classes.  Without labels of both classes every text gets the
    share of good labels as its score, or one half without any.
    """
    size = len(STATISTICS)
    value = [F.col("statistics")[i] for i in range(size)]
    known = measured.join(labels.where("quality is not null").select("doc_id", (F.col("quality") > 0).alias("good")), "doc_id")
    rows = (
        known.groupBy("good")
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.avg(v) for v in value]).alias("mean"),
            F.array(*[F.covar_pop(value[i], value[j]) for i in range(size) for j in range(i + 1)]).alias("covariance"),
        )
        .collect()
    )
    classes = {r["good"]: r for r in rows}
    if len(classes) < 2:
        chance = 1e3 * (1 if True in classes else -1 if classes else 0)
        return QualityModel(np.zeros((2, size)), np.zeros((2, size, size)), np.array([0.0, chance]))
    n = np.array([classes[c]["n"] for c in (False, True)])
    covariance = np.zeros((2, size, size))
    for c in (False, True):
        covariance[int(c)][np.tril_indices(size)] = classes[c]["covariance"]
        covariance[int(c)] += np.tril(covariance[int(c)], -1).T
    shared = np.einsum("c,cii->i", n / n.sum(), covariance) + LEAST_VARIANCE
    own = (n / (n + size))[:, None, None]
    factors = np.linalg.cholesky(own * covariance + (1 - own) * np.diag(shared) + LEAST_VARIANCE * np.eye(size))
    log_weights = np.log(n / n.sum()) - np.log(np.einsum("cii->ci", factors)).sum(axis=1)
    return QualityModel(np.array([classes[c]["mean"] for c in (False, True)]), np.linalg.inv(factors), log_weights)


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to documents with ``text_statistics``."""

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.array(batch.tolist()).reshape(len(batch), -1)) if len(batch) else [], dtype=float)

    return measured.withColumn("score", judge("statistics"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document; labels are learned from four fifths of them."""
    measured = staged(text_statistics(read_table(spark, folder, "documents")), "text_statistics")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(measured, fit_quality(measured, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )

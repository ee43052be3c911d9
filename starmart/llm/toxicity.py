"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over all their words.  A word's weight grows with the evidence that its
stem tells toxic examples from clean ones, so neutral words hardly count but none is left out.
The most similar examples are found by exact cosine.  The neighbours' distance-weighted votes,
calibrated on the examples themselves, give the score, and the neighbours are its evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.staging import staged
from starmart.sources.tables import read_table

EXAMPLES_PER_CLASS = 4000
STEM_LETTERS = range(3, 9)
NEIGHBOURS = 15
EXAMPLE_CHARS = 200_000  # longer texts are no examples
BLOCK_ROWS = 64
BLOCK_TERMS = 256  # most frequent terms, whose lists are kept by block
FIRST_BLOCKS = 4
TEXTS_AT_ONCE = 128
DECIMALS = 9  # of a cosine
ROUNDING = 1e-8  # more than rounding can add to a cosine

_WORD = re.compile(r"[^\W\d_]+")
_LATIN_1 = bytes(c if _WORD.match(chr(c)) else ord(" ") for c in range(256))  # blanks for all but letters
_FACTORS = np.random.default_rng(1).integers(0, 2**63, STEM_LETTERS[-1], np.uint64) * np.uint64(2) + np.uint64(1)

Vector = tuple[np.ndarray, np.ndarray]  # term numbers, and their counts or weights


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    text = text.lower()
    try:  # several times faster than the regular expression
        return text.encode("latin-1").translate(_LATIN_1).decode("latin-1").split()
    except UnicodeEncodeError:
        return _WORD.findall(text)


def stems(word: str) -> list[str]:
    """First three to eight letters of a word; a shorter word as it is."""
    return [word[:n] for n in STEM_LETTERS if n <= len(word)] or [word]


def sketch(text: str) -> int:
    """Smallest hash of three adjacent words; near copies of a text mostly share it."""
    words = text.lower().split()
    runs = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    return min(xxhash.xxh64_intdigest(" ".join(run)) for run in runs) >> 1


class Terms:
    """Numbers of the terms that stand for known stems, found for the words of many texts at once.

    Stems are told apart by 64-bit hashes.
    """

    def __init__(self, numbers: dict[str, int]):
        keys = self._keys(list(numbers))[:, -1]
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], np.fromiter(numbers.values(), int, len(numbers))[order]

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _keys(words: list[str]) -> np.ndarray:
        """Hashes of the beginnings of each word (down) with one letter, two and so on (across)."""
        letters = np.array(words, f"U{len(_FACTORS)}").view(np.uint32).reshape(len(words), len(_FACTORS))
        return np.cumsum(letters * _FACTORS, axis=1, dtype=np.uint64)

    def count(self, texts: Sequence[str]) -> Iterator[Vector]:
        """The terms of each text, each word's stem with the strongest evidence, and how often they occur."""
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            held = [Counter(words_of(text)) for text in texts[first : first + TEXTS_AT_ONCE]]
            text = np.repeat(np.arange(len(held)), [len(words) for words in held])
            found = self._find([*chain.from_iterable(held)])
            known = found >= 0
            n = np.fromiter(chain.from_iterable(words.values() for words in held), float, len(text))[known]
            pairs, place = np.unique(text[known] * len(self) + found[known], return_inverse=True)
            n = np.bincount(place, n, len(pairs))
            ends = np.searchsorted(pairs, np.arange(1, len(held)) * len(self))
            yield from zip(np.split(pairs % max(1, len(self)), ends), np.split(n, ends))

    def _find(self, words: list[str]) -> np.ndarray:
        """The term of each word, that of its longest known stem, or -1."""
        keys = self._keys(words)
        _, first, place = np.unique(keys[:, -1], return_index=True, return_inverse=True)
        keys, found = keys[first], np.full(len(first), -1)
        for letters in reversed(STEM_LETTERS) if len(self) else ():
            left = np.flatnonzero(found < 0)
            wanted = keys[left, letters - 1]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self) - 1)
            found[left] = np.where(self.keys[at] == wanted, self.numbers[at], -1)
        return found[place]


class CosineIndex:
    """Exact top-k cosine search over sparse unit vectors by block-max inverted lists.

    Rows with the same strongest term lie together in blocks.  The lists of the most frequent terms
    are kept block by block with the largest weight in each, which bounds what these terms can add to
    the cosines of a block.  A search visits a query's most promising blocks first, and then only
    blocks that may hold a better row.  All other terms have short lists, which are read whole.
    """

    def __init__(self, vectors: list[Vector], n_terms: int):
        strongest = [terms[np.argmax(weights)] if len(terms) else -1 for terms, weights in vectors]
        self.row = np.argsort(strongest, kind="stable")  # the row at each place
        self.n_blocks = -(-len(vectors) // BLOCK_ROWS)
        self.size = self.n_blocks * BLOCK_ROWS  # places; the last ones may stay empty
        places = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(vectors[r][0]) for r in self.row])
        terms, weights = (np.concatenate([vectors[r][n] for r in self.row] or [np.zeros(0, kind)]) for n, kind in enumerate((int, float)))
        common = np.argsort(-np.bincount(terms, minlength=n_terms), kind="stable")[:BLOCK_TERMS]
        self.common = np.full(n_terms, -1, np.int32)
        self.common[common] = np.arange(len(common))
        frequent = self.common[terms] >= 0
        lists = np.zeros((len(common), self.size))
        lists[self.common[terms[frequent]], places[frequent]] = weights[frequent]
        self.blocks = np.ascontiguousarray(lists.reshape(len(common), self.n_blocks, BLOCK_ROWS).swapaxes(0, 1))
        self.largest = self.blocks.max(axis=2).T
        rare = np.flatnonzero(~frequent)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.places, self.weights = places[rare], weights[rare]
        self.start = np.searchsorted(terms[rare], np.arange(n_terms + 1))

    def nearest(self, queries: list[Vector], k: int) -> tuple[list[Vector], float]:
        """For each query the rows of the ``k`` largest positive cosines, ties to smaller rows, and these cosines.

        Also returns the share of blocks visited.
        """
        frequent, found = np.zeros((len(queries), len(self.largest))), np.zeros((len(queries), self.size))
        for n, (terms, weights) in enumerate(queries):
            place = self.common[terms]
            frequent[n, place[place >= 0]] = weights[place >= 0]
            start = self.start[terms]
            held = self.start[terms + 1] - start
            at = np.repeat(start - np.cumsum(held) + held, held) + np.arange(held.sum())
            found[n] = np.bincount(self.places[at], np.repeat(weights, held) * self.weights[at], self.size)
        by_block = found.reshape(len(queries), self.n_blocks, BLOCK_ROWS)
        bounds = by_block.max(axis=2) + frequent @ self.largest + ROUNDING
        first = np.argsort(-bounds, axis=1)[:, :FIRST_BLOCKS]
        visited = np.zeros(bounds.shape, bool)
        np.put_along_axis(visited, first, True, axis=1)
        self._visit(visited, frequent, by_block)
        seen = np.take_along_axis(by_block, first[:, :, None], axis=1).reshape(len(queries), -1)
        least = np.partition(seen, -k, axis=1)[:, -k] if seen.shape[1] >= k else np.zeros(len(queries))
        others = ~visited & (bounds >= least[:, None])
        self._visit(others, frequent, by_block)
        visited |= others
        by_block[~visited] = 0
        return [self._best(cosines, k) for cosines in found], float(visited.mean()) if visited.size else 0.0

    def _visit(self, chosen: np.ndarray, frequent: np.ndarray, by_block: np.ndarray) -> None:
        """Add the frequent terms to the cosines of the chosen blocks (across) for each query (down)."""
        for block in np.flatnonzero(chosen.any(axis=0)):
            queries = np.flatnonzero(chosen[:, block])
            by_block[queries, block] += frequent[queries] @ self.blocks[block]

    def _best(self, cosines: np.ndarray, k: int) -> Vector:
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
        places = np.flatnonzero((cosines > 0) & (cosines >= least - ROUNDING))
        rows, near = self.row[places], np.round(cosines[places], DECIMALS)
        best = np.lexsort((rows, -near))[:k]
        return rows[best], near[best]


@dataclass
class ToxicityModel:
    """Terms with their weights, the indexed examples and the calibration of votes."""

    terms: Terms
    weight: np.ndarray
    example_ids: np.ndarray
    toxic: np.ndarray
    index: CosineIndex
    class_weight: np.ndarray  # documents that an example stands for: clean, toxic
    votes: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    calibrated: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    silent: float = 0.0  # score of a text that is like no example

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic neighbours, each weighing more the closer it is."""
        weight = cosines**2 * self.class_weight[self.toxic[rows]]
        return float(weight @ self.toxic[rows] / weight.sum())

    def score(self, counts: list[Vector]) -> Iterator[tuple[float, list[int]]]:
        """Score of each text and the example documents behind it."""
        for rows, near in self.index.nearest([unit_vector(c, self.weight[c[0]]) for c in counts], NEIGHBOURS)[0]:
            value = float(np.interp(self.vote(rows, near), self.votes, self.calibrated)) if len(rows) else self.silent
            yield value, self.example_ids[rows].tolist()


def unit_vector(counts: Vector, weight: np.ndarray) -> Vector:
    """Term counts times the weights of these terms, scaled to length one."""
    terms, n = counts
    weights = (1 + np.log(n)) * weight
    return terms, weights / (np.linalg.norm(weights) or 1.0)


def rising(scores: np.ndarray, hits: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of hits as a never falling function of the score (pooled neighbours)."""
    pools: list[list[float]] = []  # score, hits, weight
    for s, h, w in sorted(zip(scores.tolist(), (hits * weights).tolist(), weights.tolist())):
        if pools and pools[-1][0] == s:
            pools[-1][1] += h
            pools[-1][2] += w
        else:
            pools.append([s, h, w])
    merged: list[list] = []  # scores, hits, weight
    for s, h, w in pools:
        merged.append([[s], h, w])
        while len(merged) > 1 and merged[-2][1] * merged[-1][2] >= merged[-1][1] * merged[-2][2]:
            last = merged.pop()
            merged[-1] = [merged[-1][0] + last[0], merged[-1][1] + last[1], merged[-1][2] + last[2]]
    points = [(s, h / w) for scores, h, w in merged for s in (scores[0], scores[-1])]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``.

    At most ``examples_per_class`` labelled documents of each class are used, chosen by a
    hash of their id, without texts of over ``EXAMPLE_CHARS``; near copies among them count once.  Term frequencies come from all
    documents.  Rows with a null id or label teach nothing.  Without labels of both classes
    every text gets the share of toxic labels as its score.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples_per_class)
        for label in (False, True)
    ]
    # At most 2 * examples_per_class ids, so the documents are filtered without a shuffle.
    examples = docs.where(F.length("text") <= EXAMPLE_CHARS).join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    examples = staged(
        examples.withColumn("copy", F.pandas_udf(lambda t: t.map(sketch), "bigint")("text"))
        .groupBy("copy", "toxic")
        .agg(F.min_by(F.struct("doc_id", "text"), "doc_id").alias("first"))
        .select("toxic", "first.*"),
        "toxicity_examples",
    )
    taken = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    share = sizes.get(True, 0) / max(1, sum(sizes.values()))
    classes = np.array([taken.get(False, 0), taken.get(True, 0)])
    terms, seen = _stems_by_evidence(examples, classes) if classes.all() else (Terms({}), np.zeros((0, 2)))
    idf = _inverse_frequencies(docs, terms)
    weight = idf * evidence(seen, classes) ** 2
    rows = _term_counts(examples, terms).toArrow().sort_by("doc_id") if terms else None
    ids, toxic = (rows[c].to_numpy().astype(int) if rows else np.zeros(0, int) for c in ("doc_id", "toxic"))
    counts = [(t.values.to_numpy(), n.values.to_numpy()) for t, n in zip(rows["terms"], rows["n"])] if rows else []
    vectors = [unit_vector(c, weight[c[0]]) for c in counts]
    class_weight = np.array([sizes.get(c, 0) / max(1, taken.get(c, 0)) for c in (False, True)])
    model = ToxicityModel(terms, weight, ids, toxic, CosineIndex(vectors, len(terms)), class_weight, silent=share)
    if rows:
        _calibrate(model, counts, idf, seen, classes)
    return model


def evidence(seen: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each term between the classes.

    ``seen`` holds the clean and the toxic examples with the term, ``classes`` those of all.
    """
    total = np.zeros(len(seen))
    for held in (seen, classes - seen):
        expected = held.sum(axis=1, keepdims=True) * classes / classes.sum()
        total += (held * np.log(np.where(held > 0, held, 1) / np.where(held > 0, expected, 1))).sum(axis=1)
    return np.maximum(2 * total, 0)


def _stems_by_evidence(examples: DataFrame, classes: np.ndarray) -> tuple[Terms, np.ndarray]:
    """The term that stands for each stem, and the examples of each class that hold each term.

    Terms are stems numbered from the strongest evidence down; a stem is represented by the strongest
    of itself and its shorter forms.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = Counter(), Counter()
            for text, toxic in zip(frame["text"], frame["toxic"]):
                seen[toxic].update({s for word in set(words_of(text)) for s in stems(word)})
            rows = [(stem, seen[0][stem], seen[1][stem]) for stem in seen[0] | seen[1]]
            yield pd.DataFrame(rows, columns=["stem", "clean", "toxic"])

    found = (
        examples.mapInPandas(count, "stem string, clean bigint, toxic bigint")
        .groupBy("stem")
        .agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
        .toArrow()
    )
    names, seen = found["stem"].to_pylist(), np.column_stack([found["c"].to_numpy(), found["t"].to_numpy()])
    strength = np.round(evidence(seen, classes), 9).tolist()
    order = sorted(range(len(names)), key=lambda n: (-strength[n], len(names[n]), names[n]))
    terms = {names[n]: number for number, n in enumerate(order)}
    for stem in sorted((s for s in terms if len(s) > STEM_LETTERS[0]), key=len):
        terms[stem] = min(terms[stem], terms[stem[:-1]])
    return Terms(terms), seen[order]


def _inverse_frequencies(docs: DataFrame, terms: Terms) -> np.ndarray:
    """Smoothed inverse document frequency of each term over all documents."""
    if not len(terms):
        return np.zeros(0)
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, total, seen = shared.value, 0, np.zeros(len(shared.value), int)
        for frame in frames:
            total += len(frame)
            for held, _ in terms.count(frame["text"].to_numpy()):
                seen[held] += 1
        known = np.flatnonzero(seen)
        yield pd.DataFrame({"term": [-1, *known], "n": [total, *seen[known]]})

    rows = docs.select("text").mapInPandas(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(terms) + 1)  # the last one counts the documents
    found[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 1


def _term_counts(examples: DataFrame, terms: Terms) -> DataFrame:
    """Examples with the numbers of the terms they hold and how often they hold them."""
    shared = examples.sparkSession.sparkContext.broadcast(terms)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [*shared.value.count(frame["text"].to_numpy())]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "terms": [t for t, _ in found], "n": [n for _, n in found]})

    return examples.mapInPandas(count, "doc_id bigint, toxic boolean, terms array<bigint>, n array<double>")


def _calibrate(model: ToxicityModel, counts: list[Vector], idf: np.ndarray, seen: np.ndarray, classes: np.ndarray) -> None:
    """Fit scores to votes, each example judged by the others and their evidence only."""
    weight = model.class_weight
    votes, hits, weights, silent = [], [], [], weight * 0

    def as_unseen(row: int) -> Vector:
        terms, own = counts[row][0], np.eye(2, dtype=int)[model.toxic[row]]
        return unit_vector(counts[row], idf[terms] * evidence(seen[terms] - own, classes - own) ** 2)

    for first in range(0, len(counts), TEXTS_AT_ONCE):
        rows = range(first, min(first + TEXTS_AT_ONCE, len(counts)))
        for row, (found, near) in zip(rows, model.index.nearest([as_unseen(row) for row in rows], NEIGHBOURS + 1)[0]):
            others = found != row
            found, near = found[others][:NEIGHBOURS], near[others][:NEIGHBOURS]
            if len(found):
                votes.append(model.vote(found, near))
                hits.append(model.toxic[row])
                weights.append(weight[model.toxic[row]])
            else:
                silent[model.toxic[row]] += weight[model.toxic[row]]
    model.silent = float(silent[1] / silent.sum()) if silent.sum() else model.silent
    if votes:
        # One pseudo example at either end keeps scores off 0 and 1.
        votes, hits, weights = [0.0, 1.0, *votes], [0, 1, *hits], [weight.min(), weight.min(), *weights]
        model.votes, model.calibrated = rising(np.array(votes), np.array(hits), np.array(weights))


def score_texts(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add ``column``: a struct of ``score`` (0 to 1) and ``evidence``, the nearest example ids.

    Only the text is looked at, all of it; a null text scores as an empty one.  Rows and
    other columns stay as they are; an existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Texts leave the Arrow batch a few at a time, so a worker never holds a second copy of all of them.
    @F.arrow_udf("score double, evidence array<bigint>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                some = [text or "" for text in texts[first : first + TEXTS_AT_ONCE].to_pylist()]
                scores, evidence = zip(*model.score([*model.terms.count(some)]))
                yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return docs.withColumn(column, judge(F.col("text").cast("string")))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels are learned from four fifths of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.evidence",
    )

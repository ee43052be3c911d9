"""Quality scores on texts invented for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import quality

DOCS = "doc_id bigint, text string, score string"


def _texts(rnd):
    words = ["".join(rnd.choices("etaoinshrdlu", k=rnd.randint(1, 9))) for _ in range(300)]
    for n in range(600):
        text = " ".join(rnd.choices(words, k=rnd.randint(5, 200))).capitalize() + "."
        junk = [text.upper(), " ".join([words[n % 300]] * 40), text.replace(" ", " $% ")]
        yield n, junk[n % 3] if n % 5 == 0 else text, "clash"


def test_held_out_texts_are_told_apart(spark):
    docs = spark.createDataFrame([*_texts(random.Random(1)), (900, None, None), (901, "", None), (902, "é" * 10000, None)], DOCS)
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    labels = labels.union(spark.createDataFrame([(3, None), (None, 1)], labels.schema))
    measured = quality.text_statistics(docs)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(measured, quality.fit_quality(measured, labels)).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[n] >= quality.GOOD_FROM) == (n % 5 != 0) for n in range(400, 600)]
    assert np.mean(right) >= 0.97


def test_score_is_the_difference_of_normal_densities():
    rnd = np.random.default_rng(2)
    means, root = rnd.normal(size=(2, 3)), rnd.normal(size=(2, 3, 3))
    covariance = root @ root.transpose(0, 2, 1) + np.eye(3)
    factors = np.linalg.cholesky(covariance)
    log_weights = np.log([0.3, 0.7]) - np.log(np.einsum("cii->ci", factors)).sum(axis=1)
    model = quality.QualityModel(means, np.linalg.inv(factors), log_weights)
    x = rnd.normal(size=(50, 3))
    density = [
        w * np.exp(-0.5 * np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m)) / np.sqrt(np.linalg.det(c))
        for w, m, c in zip([0.3, 0.7], means, covariance)
    ]
    assert np.allclose(model.score(x), density[1] / (density[0] + density[1]))


def test_labels_of_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, None, None)], DOCS)
    measured = quality.text_statistics(docs)
    for known, score in (([(1, 1)], 1.0), ([(1, 0)], 0.0), ([], 0.5)):
        labels = spark.createDataFrame(known, "doc_id bigint, quality int")
        found = quality.score_quality(measured, quality.fit_quality(measured, labels)).collect()
        assert [round(r["score"], 6) for r in found] == [score, score]
    assert quality.score_quality(measured.limit(0), quality.fit_quality(measured.limit(0), labels)).count() == 0

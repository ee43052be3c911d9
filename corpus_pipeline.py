"""Turns a raw document table into token ids ready for training.

``STAGES`` lists the steps in order.  Each is a function of (spark, docs, folder) that works on
all documents the step before it kept; ``folder`` holds further tables such as ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import default_ranks, encode_and_decode
from starmart.llm.simhash import keep_one_of_each_group
from starmart.llm.source_mix import take_mix
from starmart.llm.staging import staged
from starmart.llm.surrogates import replace_personal_data
from starmart.llm.toxicity import fit_toxicity, held_out, score_texts
from starmart.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOXIC_FROM = 0.5  # score from which a document is rejected


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below ``TOXIC_FROM``.

    Labels held out for evaluation are not learned from.
    """
    labels = read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_texts(docs, model, "_toxicity").where(F.col("_toxicity.score") < TOXIC_FROM).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_one_of_each_group(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates for personal data, and their new length."""
    return replace_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    return encode_and_decode(docs, default_ranks(), "_coded").select(
        "doc_id",
        "source",
        "_coded.token_ids",
        (F.octet_length("_coded.token_ids") / 4).cast("bigint").alias("n_tokens"),
        (F.col("_coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_copies),
    ("surrogates", replace_private_data),
    ("source_mix", mix_by_source),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one starts."""
    docs = read_table(spark, folder, "documents").select(*DOCUMENT_COLUMNS)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, folder)

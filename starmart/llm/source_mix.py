"""Mix the sources of a corpus to target shares without sorting the documents.

A document's hash decides whether it is taken, so a source is cut at a threshold.  Word
totals by source and hash bucket show in which bucket the budget ends; only that bucket is
then split into finer ones, until the threshold stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.staging import staged
from starmart.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)  # shares of the sources in order of name, repeating
GROWTH = 1.5  # words of the mix for each word of the corpus
MOST_COPIES = 2.0  # how often a source may be repeated at most
HASH_BITS = 60
BUCKET_BITS = 12  # bits of the hash that one histogram splits


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def place_of(doc_id: Column) -> Column:
    """The document's fixed place between 0 and 2^60."""
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("string")), 64 - HASH_BITS)


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, growth: float = GROWTH, most_copies: float = MOST_COPIES
) -> DataFrame:
    """Add each source's ``target`` to ``sources(source, source_size)``.

    ``growth`` times all words are shared by weight.  A source stops at ``most_copies`` times
    its size, and the others share what that leaves until none is above its limit.
    """
    # Sources are numbered in order over range partitions, whatever their number.
    parts = staged(
        sources.repartitionByRange(F.col("source").asc_nulls_last())
        .sortWithinPartitions(F.col("source").asc_nulls_last())
        .select("source", "source_size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("id")),
        "ordered_sources",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = parts.groupBy("part").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    starts = starts.select("part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.pmod(F.col("offset") + F.col("id") - F.col("first"), F.lit(len(weights))).cast("int")
    weighed = parts.join(F.broadcast(starts), "part").select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), number + 1).alias("weight")
    )
    weighed = staged(weighed.withColumn("limit", F.col("source_size") * most_copies), "weighed_sources")
    budget = float(weighed.agg(F.sum("source_size")).first()[0] or 0) * growth
    each, full = None, -1
    while True:  # words for one unit of weight; grows as sources reach their limits
        capped = F.col("weight") * each >= F.col("limit") if each is not None else F.lit(False)
        used, open_weight, n = weighed.agg(
            F.sum(F.when(capped, F.col("limit"))), F.sum(F.when(~capped, F.col("weight"))), F.count(F.when(capped, 1))
        ).first()
        if n == full or not open_weight:
            break
        full, each = n, (budget - (used or 0.0)) / open_weight
    return weighed.select("source", "source_size", F.least("limit", F.col("weight") * (each or 0.0)).alias("target"))


def mix_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies and hash threshold of each source: ``source, copies, below``.

    ``sized`` holds ``source, place, size``.  Every document is taken ``copies`` times, and once
    more if its place lies under ``below``.  The bucket in which a budget ends is refined until
    it holds a single place, which goes to the side that comes nearer to the target.
    """
    plan = targets.where("source_size > 0").select(
        "source",
        F.floor(F.col("target") / F.col("source_size")).alias("copies"),
        (F.col("target") % F.col("source_size")).alias("rest"),
        F.lit(0).cast("bigint").alias("below"),
    )
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        plan = staged(plan, "mix_plan")
        inside = F.shiftright("place", shift + BUCKET_BITS) == F.shiftright("below", shift + BUCKET_BITS)
        buckets = (
            sized.join(plan.select(F.col("source").alias("s"), "below"), F.col("source").eqNullSafe(F.col("s")))
            .where(inside)
            .groupBy("source", F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"))
        )
        order = Window.partitionBy("source").orderBy("bucket")  # 4096 rows per source at most
        ends = (
            buckets.withColumn("upto", F.sum("size").over(order))
            .join(plan.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .where(F.col("upto") > F.col("rest"))
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "upto", "size")).alias("end"))
            .withColumnRenamed("source", "s")
        )
        plan = plan.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source",
            "copies",
            (F.col("rest") - F.coalesce(F.col("end.upto") - F.col("end.size"), F.lit(0))).alias("rest"),
            F.coalesce(F.shiftleft("end.bucket", shift), "below").alias("below"),
            F.coalesce(F.col("end.size"), F.lit(0)).alias("size"),
        )
        if shift:
            plan = plan.drop("size")
    nearer = F.when(F.col("rest") * 2 >= F.col("size"), 1).otherwise(0)
    return staged(plan.select("source", "copies", (F.col("below") + nearer).alias("below")), "mix_thresholds")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, source, place, size`` of every document, staged once for all totals."""
    return staged(
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("source").cast("string"), place_of(F.col("doc_id")).alias("place"),
            word_count(F.col("text").cast("string")).alias("size"),
        ),
        "measured_documents",
    )


def times_taken() -> Column:
    """How often the mix takes a document, from its place and its source's threshold."""
    return (F.coalesce("copies", F.lit(0)) + (F.col("place") < F.coalesce("below", F.lit(0))).cast("bigint")).cast("bigint")


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words the mix takes from every row of ``docs(doc_id, text, source)``.

    Returns ``doc_id, size, source_size, target, taken``; other columns are ignored.  A null text
    has no words, a null source is a source of its own that comes last, and rows with the
    same ``doc_id`` stand or fall together.  Runs over the same rows agree.
    """
    sized = measured(docs)
    targets = staged(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "source_targets")
    cuts = targets.join(mix_thresholds(sized, targets).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
    cuts = cuts.select(F.col("source").alias("of"), "source_size", "target", "copies", "below")
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (times_taken() * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns unchanged."""
    sized = measured(docs)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    cuts = mix_thresholds(sized, staged(targets, "source_targets")).select(F.col("source").alias("_of"), "copies", "below")
    taken = (
        docs.select(F.struct("*").alias("_row"))
        .join(cuts, F.col("_row.source").cast("string").eqNullSafe(F.col("_of")))
        .withColumn("place", place_of(F.col("_row.doc_id")))
    )
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), times_taken().cast("int")))).select("_row.*")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source."""
    return mix_sources(read_table(spark, folder, "documents"))

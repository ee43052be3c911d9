"""Secrets in texts, judged by who else in the corpus holds the same value.

Known kinds of secrets are found by pattern and always reported.  Other strings that look
random are candidates only.  Values are hashed and counted over the whole corpus by distinct
repository and owner: one that several owners share was copied from an example, while one
that a single owner holds looks live, and turns a candidate into a finding.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.staging import staged
from starmart.sources.tables import read_table

EXAMPLE_OWNERS = 3  # owners from which on a value counts as a copied example

# Kind, pattern, group that holds the value, fewest characters of that group.
PATTERNS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
ASSIGNED_NAMES = ("passw", "secret", "token", "api")  # every match of the first pattern holds one
KINDS = [kind for kind, *_ in PATTERNS] + ["random"]

_LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_MIXED = re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9].*[0-9])")
_FOUND = "array<struct<kind: string, start: int, end: int, value_hash: string>>"


def find_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, hash of the value) of known secrets and random-looking strings.

    Positions count characters.  Strings that overlap a known secret are not candidates.
    """
    found = []
    lowered = text.lower()
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not any(name in lowered for name in ASSIGNED_NAMES):
            continue
        found += [(kind, *m.span(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = [(start, end) for _, start, end, _ in found]
    for m in _LONG_RUN.finditer(text):
        if _MIXED.match(m[0]) and not any(start < m.end() and m.start() < end for start, end in taken):
            found.append(("random", *m.span(), m[0]))
    found.sort(key=lambda f: (f[1], KINDS.index(f[0])))
    return [(kind, start, end, hashlib.sha256(value.encode()).hexdigest()) for kind, start, end, value in found]


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets of every row of ``docs(doc_id, text, ...)`` with how widely each value is shared.

    ``repository`` and ``owner`` are expressions over ``docs``; a null counts as one unnamed owner.
    Returns ``doc_id`` and ``secrets``, an array by position of ``kind, start, end, value_hash,
    repositories, owners, live``.  Null and empty texts have none, repeated rows are
    reported each, and the values themselves never leave the scan.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["kind", "start", "end", "value_hash"]
        for frame in frames:
            found = [[dict(zip(names, f)) for f in find_secrets(t or "")] for t in frame.pop("text")]
            yield frame.assign(found=found)

    scanned = staged(
        docs.select(
            F.col("doc_id").cast("bigint"),
            F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
            F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
            F.col("text").cast("string"),
        )
        .mapInPandas(scan, f"doc_id bigint, repository string, owner string, found {_FOUND}")
        .withColumn("row", F.monotonically_increasing_id()),
        "secret_scan",
    )
    single = scanned.select("row", "repository", "owner", F.explode("found").alias("s")).select("*", "s.*").drop("s")
    # Repeats within an owner's repository fold up before anything is counted.
    shared = staged(
        single.groupBy("value_hash", "owner", "repository")
        .count()
        .groupBy("value_hash", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value_hash")
        .agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")),
        "secret_owners",
    )
    judged = (
        single.join(shared, "value_hash")
        .withColumn("live", F.col("owners") < example_owners)
        .where((F.col("kind") != "random") | F.col("live"))
        .withColumn("place", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "place", "kind", "end", "value_hash", "repositories", "owners", "live"))).alias("secrets"))
    )
    return scanned.join(judged, "row", "left").select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents; a source is an owner, and its texts in one language a repository."""
    found = scan_secrets(
        read_table(spark, folder, "documents"), F.concat_ws("/", "source", "lang"), F.col("source")
    )
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_text(known), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )

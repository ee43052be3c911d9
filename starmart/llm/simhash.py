"""Near-duplicate documents by SimHash fingerprints and a covering code of anchors.

A fingerprint has 64 bits.  Two fingerprints that differ in at most three bits differ
in at most one bit within the lower or within the upper 31.  For either half the
code words of the Hamming code of length 31 are the anchors: every pattern lies within one
bit of exactly one anchor (the covering radius).  Each fingerprint is copied to all
anchors within covering radius plus one bit, at most 16 for each half, so it meets every
close fingerprint at that fingerprint's own anchor, and only fingerprints that share an
anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, spanning_links
from starmart.llm.staging import staged
from starmart.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HALF_BITS = 31
SMALL_CELL = 24  # cells up to this size are compared by shifting whole columns

_BYTE_LANES = np.uint64(0x0101010101010101)
_POSITIONS = np.arange(1, HALF_BITS + 1, dtype=np.uint32)
_FLIPS = np.uint32(1) << (_POSITIONS - 1)


def bit_votes(hashes: np.ndarray) -> np.ndarray:
    """For each of the 64 bits, lowest first, how many hashes have it set.

    Eight bits are counted at a time, one in each byte of a word, in runs of 255
    hashes so that no byte overflows.
    """
    votes = np.zeros((8, 8), np.int64)
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & _BYTE_LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        votes[:, shift] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return votes.ravel()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], np.uint64)
    bits = bit_votes(hashes) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint bigint`` for every row of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within two bits of each 31-bit pattern: one row per pattern.

    The first column is the pattern's own anchor, within one bit.  A pattern that is
    itself an anchor has no other so near, and repeats it; the second result is true
    where a column holds an anchor to use.
    """
    syndrome = np.zeros(len(half), np.uint32)
    for position, flip in zip(_POSITIONS, _FLIPS):
        syndrome ^= np.where(half & flip, position, np.uint32(0))
    flip_of = np.concatenate([[np.uint32(0)], _FLIPS])
    own = half ^ flip_of[syndrome]
    # Pairs of positions whose numbers combine to the syndrome lead to the other anchors.
    first = np.broadcast_to(_POSITIONS, (len(half), HALF_BITS))
    second = first ^ syndrome[:, None]
    pair = first < second
    pair &= syndrome[:, None] > 0
    near = half[:, None] ^ flip_of[first] ^ flip_of[second]
    return np.column_stack([own, near]), np.column_stack([np.ones(len(half), bool), pair])


def _to_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        prints = frame["fingerprint"].to_numpy(np.int64)
        bits = prints.view(np.uint64)
        for side, shift in ((0, 0), (1, 33)):
            near, use = anchors(((bits >> np.uint64(shift)) & np.uint64(2**HALF_BITS - 1)).astype(np.uint32))
            row, column = np.nonzero(use)
            yield pd.DataFrame(
                {"anchor": near[row, column].astype(np.int64) * 2 + side, "fingerprint": prints[row], "own": column == 0}
            )


def _close_in_cells(cell: np.ndarray, prints: np.ndarray, own: np.ndarray, bits: int) -> np.ndarray:
    """Links among rows sorted by cell: pairs in small cells, a spanning tree in large ones."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    found = []
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        members = prints[start : start + size]
        rows = np.flatnonzero(own[start : start + size])
        near = ((r, np.flatnonzero(np.bitwise_count(members ^ members[r]) <= bits)) for r in rows)
        if tree := spanning_links(size, near):
            found.append(members[np.array(tree)])
    small = np.repeat((sizes > 1) & (sizes <= SMALL_CELL), sizes)
    cell, prints, own = cell[small], prints[small], own[small]
    for step in range(1, SMALL_CELL):
        a, b = prints[:-step], prints[step:]
        near = (cell[:-step] == cell[step:]) & (own[:-step] | own[step:])
        if not len(near) or not (cell[:-step] == cell[step:]).any():
            break
        near &= np.bitwise_count(a ^ b) <= bits
        found.append(np.column_stack([a[near], b[near]]))
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.uint64)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints differing in at most ``max_bits``.

    Takes distinct fingerprints.  Only a spanning tree is returned for a crowded
    anchor.  The anchors suit up to three bits.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover at most {MAX_BITS} differing bits")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the cell that the next batch may continue
        for frame in frames:
            if not len(frame):
                continue
            held.append(frame)
            last = frame["anchor"].iat[-1]
            if held[0]["anchor"].iat[0] == last:
                continue
            whole = pd.concat(held)
            cut = int(np.searchsorted(whole["anchor"].to_numpy(), last))
            yield link(whole.iloc[:cut])
            held = [whole.iloc[cut:]]
        if held:
            yield link(pd.concat(held))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = _close_in_cells(
            rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["own"].to_numpy(), max_bits
        )
        return pd.DataFrame(pairs.view(np.int64), columns=["a", "b"])

    return (
        prints.mapInPandas(_to_anchors, "anchor bigint, fingerprint bigint, own boolean")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(compare, "a bigint, b bigint")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns ``doc_id,
    fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` in the
    group, one row per input row.  Null and empty texts have fingerprint 0 and are linked
    like any other; a null ``doc_id`` stays null and never names a group with other
    members; equal fingerprints are compared once, however many documents share them.
    """
    printed = staged(fingerprints(docs, shingle_words), "fingerprints")
    groups = staged(
        connected_components(near_links(printed.select("fingerprint").distinct(), max_bits)).toDF("fingerprint", "linked"),
        "fingerprint_groups",
    )
    grouped = printed.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("linked", "fingerprint").alias("print_group")
    )
    smallest = staged(grouped.groupBy("print_group").agg(F.min("doc_id").alias("component_id")), "smallest_ids")
    return grouped.join(smallest, "print_group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents with one row of every near-duplicate group: that with the smallest ``doc_id``.

    Columns stay as they are.  Rows repeated under one ``doc_id`` count as copies; rows
    without a ``doc_id`` cannot be told apart and all stay.
    """
    named = docs.where("doc_id is not null")
    kept = near_duplicates(named).where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    one_each = named.join(kept, named["doc_id"] == kept["_kept"]).drop("_kept").dropDuplicates(["doc_id"])
    return one_each.unionByName(docs.where("doc_id is null"))


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))

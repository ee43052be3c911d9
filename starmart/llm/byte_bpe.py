"""Byte-level BPE over token ranks: encoding and decoding whole columns of text.

New words are encoded together.  Words of similar length fill a matrix of token ids, one word
per row and padded to the same width; in each round every row merges its leftmost pair of
lowest rank, and rows without a mergeable pair leave the matrix.  The ranks of pairs come from
a hash table held in two arrays.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_CHUNKS = 300_000  # encodings a worker remembers before it starts afresh
ROWS_AT_ONCE = 500
TEXT_AT_ONCE = 2_000_000  # characters that are cut into chunks together
MATRIX_CELLS = 1 << 20
LONG_WORD = 256  # bytes; longer words merge all equal pairs of a round at once

# White space other than the ASCII kind, and controls that only some libraries count as such.
_RARE_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_CHUNK = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_NONE = np.int32(2**31 - 1)  # rank of a pair that does not merge
_PAD = np.int32(-1)


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 token and rank."""
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines.splitlines() if line)}


class PairRanks:
    """Rank of the token that two adjacent tokens form, for arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, np.int32)
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slot(keys)
        while len(keys):  # each free slot takes one key; the rest try the next slot
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks with the shape of ``left``; a pair with padding never merges."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF).ravel()
        slots = self._slot(keys)
        held = self.keys[slots]
        ranks = np.where(held == keys, self.ranks[slots], _NONE)
        ranks[(left.ravel() < 0) | (right.ravel() < 0)] = _NONE
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            ranks[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return ranks.reshape(left.shape)


class ByteBpe:
    """Encodes texts to token ids packed as little-endian 32-bit integers, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pairs = PairRanks(ranks)
        self.whole = {token: np.array([rank], "<u4").tobytes() for token, rank in ranks.items()}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        done, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= TEXT_AT_ONCE:
                done += self._encode(part)
                part, size = [], 0
        return done + self._encode(part)

    def _encode(self, texts: list[str]) -> list[bytes]:
        # A text is cut before white space that follows other characters: no match of the
        # split pattern runs across such a place.
        chunks = [self.split(t) if _RARE_SPACE.search(t) else _CHUNK.findall(t) for t in texts]
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = set().union(*chunks).difference(self.known)
        words = {c: [w.encode() for w in self.split(c)] for c in new}
        ids = self.encode_words({w for ws in words.values() for w in ws})
        for chunk, parts in words.items():
            self.known[chunk] = b"".join([ids[w] for w in parts])
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Packed ids of single matches of the split pattern."""
        done = {w: self.whole[w] for w in words if w in self.whole}
        rest = sorted((w for w in words if w not in done), key=len)
        start = 0
        while start < len(rest):
            if len(rest[start]) > LONG_WORD:
                done[rest[start]] = self._merge_long(rest[start])
                start += 1
                continue
            width = min(LONG_WORD, -(-len(rest[start]) // 4) * 4)  # this row's length bucket
            stop = start
            while stop < len(rest) and len(rest[stop]) <= width and (stop - start) * width < MATRIX_CELLS:
                stop += 1
            self._merge_rows(rest[start:stop], width, done)
            start = stop
        return done

    def _merge_rows(self, words: list[bytes], width: int, done: dict[bytes, bytes]) -> None:
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[data], _PAD)
        ranks = np.column_stack([self.pairs(ids[:, :-1], ids[:, 1:]), np.full(len(ids), _NONE)])
        row = np.arange(len(words))
        while len(ids):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            over = best == _NONE
            if over.any():
                final = ids[over]
                packed = final[final != _PAD].astype("<u4").tobytes()
                ends = np.cumsum((final != _PAD).sum(axis=1)) * 4
                for word, start, end in zip(row[over].tolist(), [0, *ends.tolist()], ends.tolist()):
                    done[words[word]] = packed[start:end]
                ids, ranks, row, at, best = ids[~over], ranks[~over], row[~over], at[~over], best[~over]
                if not len(ids):
                    break
            every = np.arange(len(ids))
            ids[every, at] = best
            keep = np.arange(ids.shape[1]) != at[:, None] + 1
            ids = ids[keep].reshape(len(every), -1)
            ranks = ranks[keep].reshape(len(every), -1)
            after = np.minimum(at + 1, ids.shape[1] - 1)
            ranks[every, at] = np.where(after > at, self.pairs(ids[every, at], ids[every, after]), _NONE)
            before = np.maximum(at - 1, 0)
            ranks[every, before] = np.where(before < at, self.pairs(ids[every, before], ids[every, at]), ranks[every, before])

    def _merge_long(self, word: bytes) -> bytes:
        """One long word: a round merges every pair of the lowest rank, from the left.

        That equals merging them one by one unless a merge makes a pair of still lower
        rank; then the round merges the leftmost pair only.
        """
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs(ids[:-1], ids[1:])
            best = ranks.min()
            if best == _NONE:
                break
            at = np.flatnonzero(ranks == best)
            run = np.r_[0, np.cumsum(np.diff(at) != 1)]  # overlapping pairs: every other one merges
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            merged = ids.copy()
            merged[at] = best
            merged = np.delete(merged, at + 1)
            now = at - np.arange(len(at))
            left = now[now > 0]
            right = at[at + 2 < len(ids)]
            made = np.r_[self.pairs(merged[left - 1], merged[left]), self.pairs(np.full(len(right), best), ids[right + 2])]
            if len(at) > 1 and len(made) and made.min() <= best:
                merged = np.delete(np.r_[ids[: at[0]], best, ids[at[0] + 1 :]], at[0] + 1)
            ids = merged
        return ids.astype("<u4").tobytes()

    def decode(self, packed: bytes) -> bytes:
        """Bytes of a text from its packed ids."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=1)
def _coder(rank_lines: bytes) -> ByteBpe:
    """This worker's coder; it outlives a task, and so do the encodings it remembers."""
    return ByteBpe(parse_ranks(rank_lines))


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add each text's token ids as one binary value of little-endian 32-bit integers.

    A null text encodes as an empty one, to no ids.  Rows and other columns stay as
    they are; an existing column of the result's name is replaced.
    """
    lines = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_coder(lines.value).encode([t or "" for t in texts]), dtype=object)

    return docs.withColumn(ids_column, encode(F.col(text_column).cast("string")))


def decode_ids(docs: DataFrame, ranks_path: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes."""
    lines = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([_coder(lines.value).decode(p or b"") for p in packed], dtype=object)

    return docs.withColumn(bytes_column, decode(F.col(ids_column)))


def encode_and_decode(docs: DataFrame, ranks_path: str, column: str = "coded") -> DataFrame:
    """Add a struct of each text's packed ``token_ids`` and the bytes they decode to, ``decoded``.

    One worker does both, so its tables are held once.  Nulls are treated as by ``encode_texts``.
    """
    lines = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    # Results leave in small batches, so a worker never holds those of a whole incoming batch.
    @F.arrow_udf("token_ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(lines.value)
        for texts in batches:
            for first in range(0, len(texts), ROWS_AT_ONCE):
                ids = coder.encode([t or "" for t in texts[first : first + ROWS_AT_ONCE].to_pylist()])
                decoded = [coder.decode(i) for i in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["token_ids", "decoded"])

    return docs.withColumn(column, both(F.col("text").cast("string")))


def default_ranks() -> str:
    """Path of the multilingual ranks in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def run_byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; report token counts and digests of both results."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, default_ranks()).select(
        "doc_id",
        (F.octet_length("coded.token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )

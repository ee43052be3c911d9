"""Alignment of the token sequences that two tokenizers give for the same text.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same bytes at different places.
Every token points to the token that overlaps it and reaches farthest to the right.  Following
these pointers, doubled in each step, leads all tokens of a group to the same last token; a
group ends where tokens of both sides end together.  Tokens of a group overlap only among
themselves, and each overlapping pair is a link.

Neither tokenizer joins anything across a space that follows another character, so a text falls
into chunks there, and a worker aligns each distinct chunk once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import SPLIT_PATTERN
from starmart.llm.staging import staged
from starmart.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BLOCK_CHARS = 4_000_000  # documents whose links are counted together; a longer text is a block of its own
KNOWN_BYTES = 100_000_000  # alignments a worker remembers before it starts afresh

ENTRY_BYTES = 350  # Python's own share of a remembered chunk, roughly
PLAIN_CHARS = 200

# Common characters that are no white space in one library and something else in another.
_PLAIN = re.compile(r"[\t\n\r -~¡-ɏͰ-ӿ一-鿿]*[!-~¡-ɏͰ-ӿ一-鿿]")
_NOT_KEPT = -(1 << 40)  # outweighs the tokens of all other chunks
_CHUNK = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
_ALIGNED = "doc_id bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary, pairs array<bigint>, n array<bigint>"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """Bytes that a token of the piece tokenizer stands for."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of every A and every B token, given where the tokens end.

    Groups are named by the number of their last A token.  Both sides end at the same byte.
    """
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    ends_group = b_ends[over_a] == a_ends
    to = np.concatenate([np.where(ends_group, np.arange(n), n + over_a), over_b])
    while True:
        farther = to[to]
        if (farther == to).all():
            return to[:n], to[n:]
        to = farther


class Aligner:
    """Aligns texts chunk by chunk; remembers the chunks it has seen and numbers the linked pairs of ids."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_definition)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in t): i for t, i in json.loads(byte_definition)["model"]["vocab"].items() if set(t) <= set(alphabet)}
        # Encodes like tokenizer A, but several times faster; both agree on the characters of _PLAIN.
        self.fast_a = Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.space = self.b.piece_to_id("▁")
        # Token bytes by id; the ids of tokenizer B follow those of A.
        self.shift = self.a.get_vocab_size()
        of_a = {i: t for t, i in ranks.items()}
        self.bytes = [of_a.get(i, b"") for i in range(self.shift)] + [piece_bytes(self.b.id_to_piece(i)) for i in range(len(self.b))]
        self.sizes = np.array(list(map(len, self.bytes)))
        # Ids as they are written, followed by each mark.
        ids = [*range(self.shift), *range(len(self.b))]
        self.written = [b"%d%b" % (i, mark) for mark in (b",", b"|", b";") for i in ids]
        self.written_sizes = np.array(list(map(len, self.written)))
        self.forget()

    def forget(self) -> None:
        """Start afresh, so that memory stays bounded."""
        self.known: dict[str, tuple[bytes, bytes, int]] = {}
        self.number: dict[int, int] = {}
        self.size = 0

    def align(self, texts: list[str]) -> list[tuple[bytes, bytes, int]]:
        """For each text its groups as ``a1,a2|b1;a3|b2;``, its packed pair numbers, and its number of A tokens.

        A text that is empty, or that a tokenizer does not keep byte for byte, has none.
        """
        cut = [_CHUNK.findall(" " + text) if text else [] for text in texts]
        self.learn(set().union(*cut).difference(self.known))
        return [self._whole([self.known[c] for c in chunks]) for chunks in cut]

    def _whole(self, parts: list[tuple[bytes, bytes, int]]) -> tuple[bytes, bytes, int]:
        n = sum([p[2] for p in parts])
        return (b"".join([p[0] for p in parts]), b"".join([p[1] for p in parts]), n) if n > 0 else (b"", b"", 0)

    def learn(self, chunks: set[str]) -> None:
        """Encode and align new chunks."""
        plain = [c for c in chunks if len(c) <= PLAIN_CHARS and _PLAIN.fullmatch(c)]
        if plain:
            # The tokenizers keep plain chunks byte for byte.
            self._align(plain, self.fast_a.encode_ordinary("".join(plain)), self._pieces(plain))
        others = list(chunks.difference(plain))
        if others:
            kept = []
            for chunk, a, b in zip(others, self.a.encode_batch_fast(others, add_special_tokens=False), self._pieces(others)):
                if self._bytes(a.ids) == chunk.encode() == self._bytes([self.shift + i for i in b]):
                    kept.append((chunk, a.ids, b))
                else:
                    self.known[chunk] = (b"", b"", _NOT_KEPT)
            if kept:
                names, a, b = zip(*kept)
                self._align(list(names), chain.from_iterable(a), b)

    def _pieces(self, chunks: list[str]) -> list[list[int]]:
        # Tokenizer B adds the leading space of a chunk itself, but to no empty text.
        return [ids or [self.space] for ids in self.b.encode([c[1:] for c in chunks], num_threads=1)]

    def _bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes[i] for i in ids])

    def _align(self, chunks: list[str], a_ids: Iterable[int], b_ids: Iterable[list[int]]) -> None:
        """Align chunks as one long text; chunks end where tokens of both sides end."""
        a, b = (np.array(list(ids)) for ids in (a_ids, chain.from_iterable(b_ids)))
        a_ends, b_ends = np.cumsum(self.sizes[a]), np.cumsum(self.sizes[self.shift + b])
        stops = np.cumsum([len(c.encode()) for c in chunks])
        a_stops, b_stops = np.searchsorted(a_ends, stops) + 1, np.searchsorted(b_ends, stops) + 1
        a_group, b_group = group_ends(a_ends, b_ends)

        first = np.searchsorted(b_ends, a_ends - self.sizes[a], "right")  # first B token that each A token overlaps
        n = np.searchsorted(b_ends, a_ends) - first + 1
        linked = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs, at = np.unique(np.repeat(a, n) << 32 | b[linked], return_inverse=True)
        numbers = np.array([self.number.setdefault(p, len(self.number)) for p in pairs.tolist()])
        links = numbers[at].astype("<u4").tobytes()
        link_stops = (4 * np.cumsum(n)[a_stops - 1]).tolist()

        # Tokens in the order they are written: by group, A before B.
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        group, is_b = np.concatenate([a_group, b_group])[order], order >= len(a)
        mark = np.r_[np.where(group[1:] != group[:-1], 2, is_b[1:] & ~is_b[:-1]), 2]
        words = np.concatenate([a, self.shift + b])[order] + mark * len(self.bytes)
        groups = b"".join([self.written[w] for w in words.tolist()])
        group_stops = np.cumsum(self.written_sizes[words])[a_stops + b_stops - 1].tolist()

        held = zip(chunks, [0, *group_stops], group_stops, [0, *link_stops], link_stops, np.diff(a_stops, prepend=0).tolist())
        for chunk, start, stop, link_start, link_stop, tokens in held:
            self.known[chunk] = (groups[start:stop], links[link_start:link_stop], tokens)
        self.size += len(groups) + len(links) + ENTRY_BYTES * len(chunks)


@lru_cache(maxsize=1)
def _aligner(byte_definition: str, piece_model: bytes) -> Aligner:
    """This worker's aligner; it outlives a task, and so do the chunks it remembers."""
    return Aligner(byte_definition, piece_model)


def _as_block(number: int, ids: list[int], texts: list[str], aligner: Aligner) -> pa.RecordBatch:
    """Documents of a block; the first one also carries the block's distinct pairs and their counts."""
    groups, links, n_a = zip(*aligner.align(texts))
    numbers = np.frombuffer(b"".join(links), "<u4")
    times = np.bincount(numbers, minlength=len(aligner.number))
    used = np.flatnonzero(times)
    places = (np.cumsum(times > 0) - 1)[numbers].astype("<u4").tobytes()
    stops = np.cumsum(list(map(len, links))).tolist()
    marks = [(g.count(b","), g.count(b"|"), g.count(b";")) for g in groups]
    pairs = np.fromiter(aligner.number, np.int64, len(aligner.number))[used]  # numbered in the order they were added
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array([number] * len(ids), pa.int64()),
            pa.array(n_a, pa.int64()),
            pa.array([sum(m) - a for m, a in zip(marks, n_a)], pa.int64()),
            pa.array([m[2] for m in marks], pa.int64()),
            pa.array([hashlib.sha256(g[:-1]).hexdigest() if g else "" for g in groups]),
            pa.array([places[start:stop] for start, stop in zip([0, *stops], stops)], pa.binary()),
            pa.array([pairs] + [None] * (len(ids) - 1), pa.list_(pa.int64())),
            pa.array([times[used]] + [None] * (len(ids) - 1), pa.list_(pa.int64())),
        ],
        names=[c.split()[0] for c in _ALIGNED.split(", ")],
    )


def aligned_blocks(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Aligned documents in blocks of about ``BLOCK_CHARS``, with the places of their links among the block's pairs."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_tokenizer).read_bytes())
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS:
                    yield _as_block(number, ids, texts, aligner)
                    ids, texts, size, number = [], [], 0, number + 1
                    if aligner.size > KNOWN_BYTES:
                        aligner.forget()
        if ids:
            yield _as_block(number, ids, texts, aligner)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, _ALIGNED)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align both tokenizers' tokens for every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links,
    ``n_best`` (links whose pair of ids is linked most often in the corpus among all pairs with
    that B id), ``count_sum`` (corpus-wide counts summed over the links) and ``groups_sha256``.
    A text that is null, empty or not kept byte for byte by both tokenizers has zeros and an
    empty digest.  Repeated rows count each; other columns are ignored; no rows give none.
    The tokenizers are files on the driver; a text's special strings are plain text.
    """
    aligned = staged(aligned_blocks(docs, byte_tokenizer, piece_tokenizer), "aligned_tokens")
    held = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "n")).alias("place", "of"))
    held = held.select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.n").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("total"))
    same_piece = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(same_piece))
    counts = held.join(totals, "pair").select(F.col("block").alias("of_block"), "place", "total", "best")

    def look_up(documents: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        total, best = np.zeros(len(counted), np.int64), np.zeros(len(counted), np.int64)
        total[counted["place"]], best[counted["place"]] = counted["total"], counted["best"]
        places = [np.frombuffer(links, "<u4") for links in documents["links"]]
        return documents.assign(
            n_links=[len(p) for p in places],
            n_best=[int(best[p].sum()) for p in places],
            count_sum=[int(total[p].sum()) for p in places],
        )[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]

    return (
        aligned.drop("pairs", "n")
        .groupBy("block")
        .cogroup(counts.groupBy("of_block"))
        .applyInPandas(
            look_up,
            "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
        )
    )


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of all documents under two tokenizers in ``TOKENIZER_DIR``."""
    tokenizers = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    return align_tokens(read_table(spark, folder, "documents"), *tokenizers)

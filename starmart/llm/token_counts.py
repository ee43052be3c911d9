"""Token counts of whole texts, without keeping the tokens.

The tokenizer treats everything between two stretches of ASCII white space by itself, so
white space is a safe place to cut a text of any length.  Each distinct piece is encoded once
per worker, in batches of about the same number of bytes, and a text's count is the sum
over its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
BATCH_BYTES = 1 << 20
KNOWN_PIECES = 2_000_000  # counts a worker remembers before it starts afresh
CONTEXT_TOKENS = 2048


class PieceCounter:
    """Counts tokens of texts with a tokenizer that drops white space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, int] = {}

    def learn(self, pieces: set[bytes]) -> None:
        """Encode new pieces in batches of ``BATCH_BYTES``."""
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        if batch:
            self._encode(batch)

    def _encode(self, batch: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in batch], add_special_tokens=False)
        self.known.update(zip(batch, map(len, encoded)))

    def count(self, texts: list[bytes]) -> list[int]:
        pieces = [text.split() for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        self.learn(set().union(*pieces).difference(self.known))
        return [sum(map(self.known.__getitem__, p)) for p in pieces]


@lru_cache(maxsize=1)
def _counter(definition: str) -> PieceCounter:
    """This worker's counter; it outlives a task, and so do the counts it remembers."""
    return PieceCounter(definition)


def token_counts(docs: DataFrame, tokenizer_path: str, max_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """Size in bytes and tokens of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``.  A null text counts as empty, with
    0 of both; a null ``doc_id`` stays null, repeated rows are counted each, and other
    columns are ignored.  ``tokenizer_path`` is a tokenizer definition file on the driver
    whose split drops white space; no special tokens are added, and special strings
    inside a text are encoded as the tokenizer's default.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            counts = [n for part in by_bytes(texts) for n in counter.count(part)]
            sizes = pa.array(map(len, (t or b"" for t in texts)), pa.int64())
            yield pa.record_batch([batch.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
        .withColumn("over_limit", F.col("n_tokens") > max_tokens)
    )


def by_bytes(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """Texts in runs of about ``BATCH_BYTES``, in order; null becomes empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or b"")
        size += len(part[-1])
        if size >= BATCH_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts(read_table(spark, folder, "documents"), path)

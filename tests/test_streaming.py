"""Streaming first-arrival load on small hand-built deliveries (all rows made up
for the test): replays and restarts store every key exactly once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from starmart.operators.dedupe import keep_first
from starmart.plans import sales
from starmart.sources.tables import RAW_SCHEMAS
from starmart.streaming.ingest import read_ingested, start_first_arrival_load

T0 = dt.datetime(2024, 3, 1)


def _row(tid, amount, minutes, file, line):
    return (tid, "2024-03-01", 7, 9, 1, None, amount, file, line, T0 + dt.timedelta(minutes=minutes))


DELIVERIES = [
    [_row(1, "10.00", 0, "a.csv", 1), _row(2, "5", 1, "a.csv", 2), _row(2, "5", 1, "a.csv", 2)],
    [_row(3, "?", 10, "b.csv", 1), _row(1, "99.00", 11, "b.csv", 2), _row(4, "1e1", 12, "b.csv", 3)],
    [_row(4, "2", 20, "c.csv", 1), _row(5, "7", 21, "c.csv", 2), _row(5, "8", 21, "c.csv", 3)],
]


def _expected(spark):
    rows = [r for d in DELIVERIES for r in d]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["receipts"])
    return sorted(tuple(r) for r in sales.sales_from_raw(keep_first(raw, "transaction_id")).collect())


def _land(spark, landing, i):
    out = f"{landing}/d{i}"
    spark.createDataFrame(DELIVERIES[i], RAW_SCHEMAS["receipts"]).coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        os.utime(os.path.join(out, name), (1_000_000 + i, 1_000_000 + i))


def _load(spark, root):
    stream = (
        spark.readStream.schema(RAW_SCHEMAS["receipts"])
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{root}/landing")
    )
    start_first_arrival_load(
        stream, "transaction_id", "TransactionID", sales.sales_from_raw, f"{root}/fact", f"{root}/checkpoint"
    ).awaitTermination()
    return sorted(tuple(r) for r in read_ingested(spark, f"{root}/fact").select(*sales.SALE_SOURCES).collect())


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a stop before the last commit would."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    return last


def test_stream_resumes_after_a_stop(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{root}/landing")
    _land(spark, f"{root}/landing", 0)
    assert [r[0] for r in _load(spark, root)] == [1, 2]
    _land(spark, f"{root}/landing", 1)
    _land(spark, f"{root}/landing", 2)
    assert _load(spark, root) == _load(spark, root) == _expected(spark)
    assert {r[0]: r[6] for r in _load(spark, root)}[1] == 10.0


@pytest.mark.parametrize("written", ["all", "nothing", "one file"])
def test_replayed_batch_stores_every_row_once(spark, written):
    root = tempfile.mkdtemp(prefix="replay-")
    os.makedirs(f"{root}/landing")
    for i in range(len(DELIVERIES)):
        _land(spark, f"{root}/landing", i)
    assert _load(spark, root) == _expected(spark)
    batch = f"{root}/fact/batch={_forget_last_commit(f'{root}/checkpoint')}"
    if written != "all":
        files = [name for name in os.listdir(batch) if name.endswith(".parquet")]
        for name in files if written == "nothing" else files[1:]:
            os.remove(f"{batch}/{name}")
    assert _load(spark, root) == _expected(spark)


def test_state_holds_every_column_of_a_first_arrival_once(spark):
    root = tempfile.mkdtemp(prefix="state-")
    os.makedirs(f"{root}/landing")
    _land(spark, f"{root}/landing", 0)
    _load(spark, root)
    stored = spark.read.format("statestore").load(f"{root}/checkpoint").schema.simpleString()
    assert [stored.count(f"{column}:") for column in spark.createDataFrame([], RAW_SCHEMAS["receipts"]).columns] == [1] * 10

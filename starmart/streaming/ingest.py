"""Continuous first-arrival load of raw deliveries into a fact folder.

Raw lines arrive as files, in arrival order.  Spark's state store remembers the first row of
every key and the batch that brought it.  Each micro-batch writes the rows of keys it brought
itself, shaped as fact rows, to ``<target>/batch=<n>``.

Restarts: stream progress and state live in the checkpoint folder, so a restarted query
resumes after the last committed batch.  A batch that was written but not committed is
replayed with the state and the time of its first attempt, and adds only rows which that one
did not store, so readers that follow the folder see every row once.

Scale: a batch looks up its own keys only and never reads the stored fact.  The state is kept
by RocksDB on the executors' disks, with a copy in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.tables import ARRIVAL_ORDER

BATCH_COLUMN = "batch"
STATE_STORE = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the stored rows would look up every key once more.
    "rocksdb.trackTotalNumberOfRows": "false",
}


def read_ingested(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored fact rows (without the batch column), or None before the first write."""
    try:
        stored = spark.read.parquet(target)
    except AnalysisException:
        return None
    return stored.drop(BATCH_COLUMN)


def first_arrivals(stream: DataFrame, key: str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The earliest row of each key, once, in the micro-batch that brings the key."""
    now = F.current_timestamp()  # the time of the micro-batch, also when it is replayed
    packed = [*order, *[c for c in stream.columns if c not in order and c != key]]
    known = (
        stream.withColumn("_now", now)
        .groupBy(key)
        .agg(F.min(F.struct(*packed)).alias("_first"), F.min("_now").alias("_since"))
    )
    rows = known.where(F.col("_since") == now).select(key, "_first.*")
    return rows.select(*stream.columns)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time being; their own values come back after."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_first_arrival_load(
    stream: DataFrame,
    key: str,
    fact_key: str,
    shape: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    order: Sequence[str] = ARRIVAL_ORDER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load of a raw stream into ``target``.

    ``key`` is the raw key column, ``fact_key`` its name after ``shape`` (the
    function that turns raw rows into fact rows).  With ``available_now`` the query
    processes what has landed and stops; otherwise it keeps running.
    """

    def write(firsts: DataFrame, batch_id: int) -> None:
        facts, folder = shape(firsts), f"{target}/{BATCH_COLUMN}={batch_id}"
        earlier = read_ingested(stream.sparkSession, folder)
        if earlier is not None:
            facts = facts.join(earlier.select(fact_key), fact_key, "left_anti")
        # State comes from many small partitions; adaptive execution makes few files of a good size of them.
        with settings(firsts.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            facts.hint("rebalance").write.mode("append").parquet(folder)

    writer = (
        first_arrivals(stream, key, order)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with settings(stream.sparkSession, {f"spark.sql.streaming.stateStore.{name}": value for name, value in STATE_STORE.items()}):
        return writer.start()

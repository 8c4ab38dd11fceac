"""One stream, several writers per micro-batch.

``foreachBatch`` hands each micro-batch to the writers as a bounded DataFrame.
The batch is cached once so the source is read once however many writers there
are, and released in a ``finally`` so a failing writer does not leak it. Writers
overwrite a folder named for the batch id, so when Spark retries a batch after a
failure, the retry replaces its own earlier output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationflow.sinks.topic import FolderTopic, KafkaTopic, publish_batch

BatchWriter = Callable[[DataFrame, int], None]


def parquet_batch_writer(folder: str, columns: Sequence[str] = ("value",)) -> BatchWriter:
    """Write each batch as Parquet to ``folder/batch_id=<id>``, replacing it on retry."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def topic_batch_writer(target: KafkaTopic | FolderTopic) -> BatchWriter:
    """Publish each batch to a topic. A folder target is replaced per batch id;
    Kafka has no such replace, so a retried batch may be published twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if isinstance(target, FolderTopic):
            publish_batch(batch, FolderTopic(f"{target.path}/batch_id={batch_id}"), mode="overwrite")
        else:
            publish_batch(batch, target)

    return write


def deliver(batch: DataFrame, batch_id: int, writers: Sequence[BatchWriter]) -> None:
    """Hand one micro-batch to every writer, reading its source once.

    The batch is cached before the first writer and released afterwards, even
    when a writer fails; the failure then propagates and fails the query, and
    Spark retries the batch with the same id on restart.
    """
    cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for write in writers:
            write(cached, batch_id)
    finally:
        cached.unpersist()


def fan_out(
    stream: DataFrame,
    writers: Sequence[BatchWriter],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query handing every micro-batch to each writer in turn."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        deliver(batch, batch_id, writers)

    writer = stream.writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

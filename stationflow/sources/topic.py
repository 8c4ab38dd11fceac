"""The raw topic: from the message bus, or from a Parquet table of its records.

A topic record has the bus's columns ``key, value, topic, partition, offset,
timestamp, timestampType``; jobs use ``value`` (the payload bytes) and, for
audits, the record's position and time. A table with the same columns (a
retained copy of the topic) can be read as a batch or replayed as a stream.

Reading from Kafka needs Spark's Kafka connector on the classpath
(``org.apache.spark:spark-sql-kafka-0-10_2.13``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.schema import WIRE_RECORD


def kafka_source_options(servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options subscribing to one topic. Without ``startingOffsets`` a new query
    starts at the latest offset; a restarted one continues from its checkpoint."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, **extra}


def read_topic(spark: SparkSession, servers: str, topic: str, **extra: str) -> DataFrame:
    """Subscribe to ``topic`` as a stream of topic records.

    ``extra`` passes connector options through. At scale two matter: a topic
    has far fewer partitions than a cluster has cores, and ``minPartitions``
    splits each micro-batch's offset ranges over more tasks without a shuffle;
    ``maxOffsetsPerTrigger`` bounds a micro-batch after a long stop, so a
    restart catches up in steady batches instead of one huge one.
    """
    return spark.readStream.format("kafka").options(**kafka_source_options(servers, topic, **extra)).load()


def read_topic_batch(spark: SparkSession, servers: str, topic: str, **extra: str) -> DataFrame:
    """Everything the topic retains, as one bounded batch (for backfills)."""
    options = kafka_source_options(
        servers, topic, startingOffsets="earliest", endingOffsets="latest", **extra
    )
    return spark.read.format("kafka").options(**options).load()


def read_topic_table(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """A Parquet table of topic records (a file or a folder), as a batch.

    With ``partitions`` the records are first dealt over that many, which pays off
    when few large row groups would otherwise leave most cores idle in the parse.
    """
    records = spark.read.schema(WIRE_RECORD).parquet(path)
    return records.repartition(partitions) if partitions else records


_GLOB_CHARS = set("*?[]{}")


def _exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source needs a folder or a glob; a plain path to a single
    file is rejected. A glob naming just that path is accepted whether it is one
    file or a folder of files (as Spark writes tables), so both layouts stream.
    """
    path = path.rstrip("/")
    if _GLOB_CHARS & set(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_topic_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay a Parquet table of topic records (a file, a folder or a glob) as a stream.

    Files added to a folder later, in any subfolder, are picked up by the running
    query, and the query's checkpoint records which files it has already
    processed. Folder names are not read as partition columns: the record schema
    is fixed.
    """
    reader = spark.readStream.schema(WIRE_RECORD).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_exact_glob(path))

"""Readers for the raw topic, landed JSON files, dump documents and the archive."""

from stationflow.sources.files import (
    read_archive,
    read_json_documents,
    read_json_lines,
    stream_json_lines,
)
from stationflow.sources.topic import (
    read_topic,
    read_topic_batch,
    read_topic_table,
    stream_topic_table,
)

__all__ = [
    "read_archive",
    "read_json_documents",
    "read_json_lines",
    "read_topic",
    "read_topic_batch",
    "read_topic_table",
    "stream_json_lines",
    "stream_topic_table",
]

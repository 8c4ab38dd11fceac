"""Running streams: bounded runs and micro-batch fan-out to several writers."""
from stationflow.streaming.fanout import deliver, fan_out, parquet_batch_writer, topic_batch_writer

__all__ = ["deliver", "fan_out", "parquet_batch_writer", "topic_batch_writer"]

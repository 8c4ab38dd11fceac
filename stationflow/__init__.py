"""Weather-station telemetry verification on Spark.

Stations publish JSON *envelopes*: a station id and a list of timestamped samples,
each holding many channel measurements with quality flags. This package turns those
messages into long-format readings (one row per channel of a message's first
sample), keeps the readings that pass the quality rules, and publishes or stores
them, with reports on what verification drops. Batch and Structured Streaming
jobs share the same DataFrame transforms, which are built only from Spark's own
column expressions.

Layout:

- ``schema``: the fixed message schemas and the allow-list of channel names.
- ``functions``: column expressions (quality rules, strict timestamp parsing, JSON).
- ``operators``: DataFrame-to-DataFrame transforms (parse, flatten, verify,
  quality reports, row selection after an expensive expression).
- ``sources`` / ``sinks``: topic, file, document, archive and table readers and
  writers.
- ``streaming``: bounded runs and micro-batch fan-out.
- ``plans``: end-to-end jobs, the queries over a folder of tables, and DuckDB
  statements of what those queries return.
- ``session``: recommended settings and the shared folder jobs write to.
- ``python -m stationflow``: standalone entry points for the jobs.
"""

from stationflow.schema import CHANNELS, ENVELOPE

__all__ = ["CHANNELS", "ENVELOPE"]

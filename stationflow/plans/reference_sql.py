"""Reference SQL (DuckDB dialect) stating what the table queries return.

These statements are an independent statement of the same rules, written over
the tables registered as views under their own names. They share no code with
the Spark jobs: JSON types are checked field by field with ``json_type``
instead of a schema-driven parser, so a test comparing the two checks the parse
rules as well as the flattening and the verification rule.

Parse rules stated here: a payload counts only when it is one JSON object; keys
match exactly; a field of the wrong JSON type is null on its own (a quoted
number other than "NaN", 1.0 for an integer, an integer beyond 32 bits, a quoted
boolean); a non-string ``datetime`` or ``name`` is kept as its JSON text.
"""

from stationflow.schema import CHANNEL, CHANNELS, ENVELOPE, SAMPLE, SENTINEL_VALUE, STATUS_OK

# The allow-list as an SQL list literal.
ALLOWED_NAMES = "(" + ", ".join(f"'{name}'" for name in CHANNELS) + ")"

# Strict instant shape and offset suffix, as in ``functions.timestamps``.
_INSTANT = r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?'"
_OFFSET = r"'(Z|[+-]\d{2}:\d{2})$'"


def _instant(text: str) -> str:
    """SQL turning datetime text into a UTC TIMESTAMP, or NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, {_INSTANT}) THEN make_timestamp(epoch_us(TRY_CAST("
        f"CASE WHEN regexp_matches({text}, {_OFFSET}) THEN {text} ELSE {text} || 'Z' END AS TIMESTAMPTZ))) END"
    )


def _int32(json: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({json}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract({json}, '{path}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract({json}, '{path}') AS INTEGER) END"
    )


def _text(json: str, path: str) -> str:
    return (
        f"CASE json_type({json}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({json}, '{path}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({json}, '{path}') AS VARCHAR) END"
    )


# Raw topic records as text, with whether each payload is one JSON object.
WIRE_OBJECTS = """
records AS (
  SELECT row_number() OVER () AS rid, "partition", "offset", "timestamp", decode(value) AS txt
  FROM wire_records
), objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_object
  FROM records
), docs AS (
  SELECT *, CASE WHEN is_object THEN CAST(txt AS JSON) END AS j FROM objects
)"""

# From parsed objects (``docs``) to flat first-sample readings with flags;
# ``carry`` names extra columns of ``docs`` kept on every reading.
def _reading_steps(carry: tuple[str, ...] = ()) -> str:
    kept = "".join(f"{c}, " for c in carry)
    return f"""
, messages AS (
  SELECT "partition", "offset", is_object, {kept}
         {_int32('j', '$.stationId')} AS stationId,
         CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data') END AS data
  FROM docs
), firsts AS (
  SELECT *, CASE WHEN json_type(data, '$[0]') = 'OBJECT' THEN json_extract(data, '$[0]') END AS sample
  FROM messages
), samples AS (
  SELECT *, {_text('sample', '$.datetime')} AS datetime,
         CASE WHEN json_type(sample, '$.channels') = 'ARRAY' THEN json_extract(sample, '$.channels') END AS channels
  FROM firsts
), candidates AS (
  SELECT {kept}stationId, datetime, unnest(CAST(channels AS JSON[])) AS ch FROM samples
), readings AS (
  SELECT {kept}stationId, datetime,
         {_text('ch', '$.name')} AS channel,
         CASE WHEN json_type(ch, '$.value') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                   THEN CAST(json_extract(ch, '$.value') AS DOUBLE)
              WHEN json_type(ch, '$.value') = 'VARCHAR' AND json_extract_string(ch, '$.value') = 'NaN'
                   THEN CAST('NaN' AS DOUBLE) END AS value,
         {_int32('ch', '$.status')} AS status,
         CASE WHEN json_type(ch, '$.valid') = 'BOOLEAN' THEN CAST(json_extract(ch, '$.valid') AS BOOLEAN) END AS valid
  FROM candidates
), checked AS (
  SELECT *,
         coalesce(valid, false) AS pass_valid,
         coalesce(status = {STATUS_OK}, false) AS pass_status,
         coalesce(channel IN {ALLOWED_NAMES}, false) AS pass_channel,
         value IS NOT NULL AS has_value
  FROM readings
), verified AS (
  SELECT {kept}stationId, datetime, channel, value FROM checked
  WHERE pass_valid AND pass_status AND pass_channel AND has_value
)
"""


READING_STEPS = _reading_steps()
TIMED_READING_STEPS = _reading_steps(('"timestamp"',))

_WIRE = "WITH " + WIRE_OBJECTS + READING_STEPS
# Wire statements that need each record's identity carry its row id.
_WIRE_BY_RECORD = "WITH " + WIRE_OBJECTS + _reading_steps(("rid", "txt", '"timestamp"'))

DECODED_PAYLOADS_SQL = "SELECT decode(value) AS value FROM wire_records"

VERIFIED_READINGS_SQL = _WIRE + "SELECT * FROM verified"

NORMALIZED_READINGS_SQL = _WIRE + "SELECT stationId, datetime, channel, value, status, valid FROM readings"

_READING_FIELDS = "SELECT stationId, datetime, channel, value, status, valid FROM checked"
FLAGGED_VALID_SQL = _WIRE + _READING_FIELDS + " WHERE pass_valid"
STATUS_OK_SQL = _WIRE + _READING_FIELDS + " WHERE pass_status"
KNOWN_CHANNEL_SQL = _WIRE + _READING_FIELDS + " WHERE pass_channel"

TYPED_READINGS_SQL = _WIRE + f"""
SELECT stationId, {_instant('datetime')} AS datetime, channel, value, status, valid
FROM readings WHERE value IS NOT NULL AND status IS NOT NULL AND valid IS NOT NULL"""

VERIFIED_TYPED_READINGS_SQL = _WIRE + f"""
SELECT stationId, {_instant('datetime')} AS datetime, channel, value FROM verified"""

VERIFIED_COUNT_SQL = _WIRE + "SELECT count(*) AS n_verified FROM verified"

VERIFIED_BY_STATION_SQL = _WIRE + """
SELECT stationId, count(*) AS n_verified, count(DISTINCT channel) AS n_channels
FROM verified GROUP BY stationId"""

CHANNEL_NAME_AUDIT_SQL = _WIRE + f"""
SELECT channel, coalesce(channel IN {ALLOWED_NAMES}, false) AS allowed,
       count(*) AS n_candidates,
       count(*) FILTER (WHERE pass_valid AND pass_status AND pass_channel AND has_value) AS n_verified
FROM checked GROUP BY channel"""

REJECTED_READINGS_SQL = _WIRE + """
SELECT stationId, datetime, channel, value, status, valid,
       NOT pass_valid AS not_valid, NOT pass_status AS bad_status,
       NOT pass_channel AS unknown_channel, NOT has_value AS no_value
FROM checked WHERE NOT (pass_valid AND pass_status AND pass_channel AND has_value)"""

VERIFICATION_FUNNEL_SQL = _WIRE + """
SELECT (SELECT count(*) FROM wire_records) AS messages,
       (SELECT count(*) FROM messages WHERE is_object) AS parsed,
       (SELECT count(*) FROM messages WHERE is_object AND json_array_length(data) >= 2) AS later_samples,
       count(*) AS candidates,
       count(*) FILTER (WHERE pass_valid) AS pass_valid,
       count(*) FILTER (WHERE pass_status) AS pass_status,
       count(*) FILTER (WHERE pass_channel) AS pass_channel,
       count(*) FILTER (WHERE pass_valid AND pass_status AND pass_channel AND has_value) AS verified
FROM checked"""

MALFORMED_MESSAGES_SQL = _WIRE_BY_RECORD + """
, reasons AS (
  SELECT "partition", "offset",
         CASE WHEN txt IS NULL THEN 'null_payload'
              WHEN NOT is_object THEN 'unparseable'
              WHEN sample IS NULL THEN 'no_sample'
              WHEN channels IS NULL OR json_array_length(channels) = 0 THEN 'no_channels' END AS reason
  FROM samples
)
SELECT "partition", "offset", reason FROM reasons WHERE reason IS NOT NULL"""

IGNORED_SAMPLES_SQL = _WIRE + f"""
, later AS (
  SELECT "partition", "offset", CAST(i AS INTEGER) AS position,
         CAST(data AS JSON[])[i] AS smp
  FROM messages, range(2, CAST(coalesce(json_array_length(data), 0) AS BIGINT) + 1) AS r(i)
)
SELECT "partition", "offset", position,
       CASE WHEN json_type(smp) = 'OBJECT' THEN {_text('smp', '$.datetime')} END AS datetime,
       CASE WHEN json_type(smp, '$.channels') = 'ARRAY'
            THEN CAST(json_array_length(smp, '$.channels') AS INTEGER) END AS n_channels
FROM later"""

LATE_MESSAGES_SQL = _WIRE_BY_RECORD + f"""
, instants AS (
  SELECT m.rid, m."partition", m."offset", m.stationId, m."timestamp",
         {_instant(_text('smp', '$.datetime'))} AS instant
  FROM messages m, unnest(CAST(m.data AS JSON[])) AS u(smp)
), newest AS (
  SELECT rid, any_value("partition") AS "partition", any_value("offset") AS "offset",
         any_value(stationId) AS stationId, any_value("timestamp") AS "timestamp",
         max(instant) AS newest_sample
  FROM instants GROUP BY rid HAVING max(instant) IS NOT NULL
)
SELECT "partition", "offset", stationId, newest_sample,
       make_timestamp(epoch_us("timestamp")) AS "timestamp",
       (epoch_us("timestamp") - epoch_us(newest_sample)) / 1e6 AS lateness_seconds
FROM newest
WHERE (epoch_us("timestamp") - epoch_us(newest_sample)) / 1e6 > 3600"""

LATEST_READINGS_SQL = _WIRE + f"""
, timed AS (
  SELECT stationId, channel, {_instant('datetime')} AS sampled_at, datetime, value FROM verified
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY stationId, channel ORDER BY sampled_at DESC, value DESC, datetime DESC) AS rank
  FROM timed WHERE sampled_at IS NOT NULL
)
SELECT stationId, channel, sampled_at, datetime, value FROM ranked WHERE rank = 1"""

STATION_REPORTING_GAPS_SQL = _WIRE + f"""
, instants AS (
  SELECT m.stationId, {_instant(_text('smp', '$.datetime'))} AS instant
  FROM messages m, unnest(CAST(m.data AS JSON[])) AS u(smp)
  WHERE m.stationId IS NOT NULL
), hours AS (
  SELECT DISTINCT stationId,
         make_timestamp(CAST(floor(epoch_us(instant) / 3600000000) * 3600000000 AS BIGINT)) AS hour
  FROM instants WHERE instant IS NOT NULL
), stepped AS (
  SELECT stationId, lag(hour) OVER (PARTITION BY stationId ORDER BY hour) AS previous, hour AS gap_end
  FROM hours
)
SELECT stationId, previous + INTERVAL 1 HOUR AS gap_start, gap_end,
       CAST(date_diff('hour', previous, gap_end) - 1 AS BIGINT) AS silent_hours
FROM stepped WHERE previous IS NOT NULL AND date_diff('hour', previous, gap_end) - 1 >= 1"""

SENTINEL_READINGS_SQL = _WIRE + f"""
SELECT stationId, channel, count(*) AS n_verified,
       count(*) FILTER (WHERE value = {SENTINEL_VALUE}) AS n_sentinel,
       count(*) FILTER (WHERE isnan(value)) AS n_nan
FROM verified GROUP BY stationId, channel
HAVING count(*) FILTER (WHERE value = {SENTINEL_VALUE}) > 0 OR count(*) FILTER (WHERE isnan(value)) > 0"""

REDELIVERED_READINGS_SQL = """
WITH repeated AS (
  SELECT decode(value) AS txt, count(*) AS n_copies
  FROM wire_records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
), objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_object
  FROM repeated
), docs AS (
  SELECT CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset", n_copies, is_object,
         CASE WHEN is_object THEN CAST(txt AS JSON) END AS j
  FROM objects
)""" + _reading_steps(("n_copies",)) + "SELECT stationId, datetime, channel, value, n_copies FROM verified"

VERIFIED_HOURLY_STATS_SQL = _WIRE + f"""
, timed AS (
  SELECT stationId, channel, value, {_instant('datetime')} AS instant,
         NOT isnan(value) AND value <> {SENTINEL_VALUE} AS real
  FROM verified
)
SELECT stationId, channel,
       make_timestamp(CAST(floor(epoch_us(instant) / 3600000000) * 3600000000 AS BIGINT)) AS hour,
       count(*) AS n_readings,
       count(*) FILTER (WHERE real) AS n_measured,
       min(value) FILTER (WHERE real) AS min_value,
       max(value) FILTER (WHERE real) AS max_value,
       avg(value) FILTER (WHERE real) AS mean_value
FROM timed WHERE instant IS NOT NULL
GROUP BY stationId, channel, hour"""

CLOCK_SKEWED_MESSAGES_SQL = _WIRE_BY_RECORD + f"""
, instants AS (
  SELECT m.rid, m."partition", m."offset", m.stationId, m."timestamp",
         {_instant(_text('smp', '$.datetime'))} AS instant
  FROM messages m, unnest(CAST(m.data AS JSON[])) AS u(smp)
), newest AS (
  SELECT rid, any_value("partition") AS "partition", any_value("offset") AS "offset",
         any_value(stationId) AS stationId, any_value("timestamp") AS "timestamp",
         max(instant) AS newest_sample
  FROM instants GROUP BY rid HAVING max(instant) IS NOT NULL
)
SELECT "partition", "offset", stationId, newest_sample,
       make_timestamp(epoch_us("timestamp")) AS "timestamp",
       (epoch_us(newest_sample) - epoch_us("timestamp")) / 1e6 AS skew_seconds
FROM newest
WHERE epoch_us("timestamp") < epoch_us(newest_sample)"""

STATION_INVENTORY_SQL = "WITH " + WIRE_OBJECTS + _reading_steps(("rid", '"timestamp"')) + """
, stations AS (
  SELECT stationId, count(*) AS n_messages,
         make_timestamp(epoch_us(min("timestamp"))) AS first_timestamp,
         make_timestamp(epoch_us(max("timestamp"))) AS last_timestamp
  FROM messages GROUP BY stationId
), verified_per_station AS (
  SELECT stationId, count(*) AS n_verified, list_sort(list_distinct(list(channel))) AS channels
  FROM verified GROUP BY stationId
)
SELECT s.stationId, s.n_messages, s.first_timestamp, s.last_timestamp,
       coalesce(v.n_verified, 0) AS n_verified, coalesce(v.channels, []) AS channels
FROM stations s LEFT JOIN verified_per_station v ON s.stationId IS NOT DISTINCT FROM v.stationId"""

STALE_CHANNELS_SQL = "WITH " + WIRE_OBJECTS + _reading_steps(("rid", '"timestamp"')) + """
, station_last AS (
  SELECT stationId, max("timestamp") AS station_last_message
  FROM messages WHERE stationId IS NOT NULL GROUP BY stationId
), channel_last AS (
  SELECT stationId, channel, max("timestamp") AS last_verified
  FROM verified WHERE stationId IS NOT NULL GROUP BY stationId, channel
)
SELECT c.stationId, c.channel, make_timestamp(epoch_us(c.last_verified)) AS last_verified,
       make_timestamp(epoch_us(s.station_last_message)) AS station_last_message
FROM channel_last c JOIN station_last s USING (stationId)
WHERE epoch_us(s.station_last_message) - epoch_us(c.last_verified) > 24 * 3600000000"""

CHANNEL_STATUS_CODES_SQL = _WIRE + """
SELECT channel, status, valid, count(*) AS n_candidates FROM readings GROUP BY channel, status, valid"""

DUPLICATE_PAYLOADS_SQL = """
SELECT decode(value) AS value, count(*) AS n_copies,
       make_timestamp(epoch_us(min("timestamp"))) AS first_timestamp,
       make_timestamp(epoch_us(max("timestamp"))) AS last_timestamp
FROM wire_records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""

ENVELOPE_VERIFIED_SQL = f"""
WITH firsts AS (
  SELECT stationId, data[1] AS smp FROM envelopes
), candidates AS (
  SELECT stationId, smp.datetime AS datetime, unnest(smp.channels) AS ch FROM firsts
)
SELECT stationId, datetime, ch.name AS channel, ch.value AS value FROM candidates
WHERE ch.valid AND ch.status = {STATUS_OK} AND ch.value IS NOT NULL AND ch.name IN {ALLOWED_NAMES}"""

STATION_DAILY_SUMMARY_SQL = "WITH " + WIRE_OBJECTS + _reading_steps(("rid", '"timestamp"')) + """
, totals AS (
  SELECT stationId, CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS day, count(*) AS messages
  FROM messages GROUP BY ALL
), tested AS (
  SELECT stationId, CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS day, count(*) AS candidates,
         count(*) FILTER (WHERE pass_valid AND pass_status AND pass_channel AND has_value) AS verified,
         count(*) FILTER (WHERE NOT pass_valid) AS not_valid,
         count(*) FILTER (WHERE NOT pass_status) AS bad_status,
         count(*) FILTER (WHERE NOT pass_channel) AS unknown_channel,
         count(*) FILTER (WHERE NOT has_value) AS no_value
  FROM checked GROUP BY ALL
)
SELECT t.stationId, t.day, messages, coalesce(candidates, 0), coalesce(verified, 0), coalesce(not_valid, 0),
       coalesce(bad_status, 0), coalesce(unknown_channel, 0), coalesce(no_value, 0)
FROM totals t LEFT JOIN tested c ON t.stationId IS NOT DISTINCT FROM c.stationId AND t.day = c.day"""

_CHANNEL_COLUMNS = ", ".join(f"max(value) FILTER (WHERE channel = '{name}') AS \"{name}\"" for name in CHANNELS)
OBSERVATION_TABLE_SQL = "WITH " + WIRE_OBJECTS + _reading_steps(('"timestamp"',)) + f"""
, timed AS (
  SELECT stationId, {_instant('datetime')} AS instant, channel, value, "timestamp" FROM verified
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY stationId, instant, channel ORDER BY "timestamp" DESC, value DESC) AS rank
  FROM timed WHERE stationId IS NOT NULL AND instant IS NOT NULL
)
SELECT stationId, instant AS datetime, {_CHANNEL_COLUMNS} FROM ranked WHERE rank = 1 GROUP BY stationId, instant"""

ARCHIVE_BY_DAY_SQL = """
WITH records AS (
  SELECT json_extract_string(line, '$.value') AS txt FROM archive_lines
), objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_object
  FROM records
), docs AS (
  SELECT CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset", txt, is_object,
         CASE WHEN is_object THEN CAST(txt AS JSON) END AS j
  FROM objects
)""" + _reading_steps(("txt",)) + f"SELECT CAST({_instant('datetime')} AS DATE) AS day, txt AS value FROM samples"

# Envelopes from JSON text that is an object or an array of objects, one per
# line (``source_sql`` yields one ``txt`` per line or per document).
def _document_objects(source_sql: str) -> str:
    return f"""
texts AS ({source_sql}
), kinds AS (
  SELECT txt, CASE WHEN json_valid(txt) THEN json_type(txt) END AS kind FROM texts
), elements AS (
  SELECT unnest(CAST(CASE WHEN kind = 'ARRAY' THEN txt END AS JSON[])) AS e FROM kinds
), docs AS (
  SELECT CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset",
         true AS is_object, CAST(txt AS JSON) AS j
  FROM kinds WHERE kind = 'OBJECT'
  UNION ALL
  SELECT NULL, NULL, true, e FROM elements WHERE json_type(e) = 'OBJECT'
)"""


LANDED_OBJECTS = _document_objects("SELECT line AS txt FROM landed_lines")
DUMP_OBJECTS = _document_objects("SELECT body AS txt FROM station_dumps")
ARCHIVE_OBJECTS = """
lines AS (
  SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
              AND json_type(line, '$.value') = 'VARCHAR' THEN json_extract_string(line, '$.value') END AS txt
  FROM archive_lines
), objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_object
  FROM lines
), docs AS (
  SELECT CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset", is_object,
         CASE WHEN is_object THEN CAST(txt AS JSON) END AS j
  FROM objects
)"""

_HISTORY_SOURCES = {
    "topic": WIRE_OBJECTS, "archive": ARCHIVE_OBJECTS, "landed": LANDED_OBJECTS, "dumps": DUMP_OBJECTS,
}
READING_HISTORY_SQL = "WITH " + ", ".join(
    f"{name} AS (WITH {objects}{READING_STEPS} SELECT * FROM verified)" for name, objects in _HISTORY_SOURCES.items()
) + f", envelope_rows AS ({ENVELOPE_VERIFIED_SQL}), every AS (" + " UNION ALL ".join(
    f"SELECT *, '{name}' AS source FROM {'envelope_rows' if name == 'envelopes' else name}" for name in (*_HISTORY_SOURCES, "envelopes")
) + ") SELECT stationId, datetime, channel, value + 0 AS value, " + ", ".join(
    f"bool_or(source = '{name}') AS in_{name}" for name in (*_HISTORY_SOURCES, "envelopes")
) + " FROM every GROUP BY stationId, datetime, channel, value + 0"

# Values by station, time and channel, without null places and (``measured``) without NaN and -9999.
OBSERVED_VALUES = f"""WITH wide AS ({OBSERVATION_TABLE_SQL}), vals AS (
  UNPIVOT wide ON {", ".join(f'"{name}"' for name in CHANNELS)} INTO NAME channel VALUE value
), measured AS (
  SELECT * FROM vals WHERE NOT isnan(value) AND value <> {SENTINEL_VALUE}
)"""

FROZEN_SENSORS_SQL = OBSERVED_VALUES + """, marked AS (
  SELECT *, CASE WHEN value = lag(value) OVER series THEN 0 ELSE 1 END AS changed FROM vals
  WINDOW series AS (PARTITION BY stationId, channel ORDER BY datetime)
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY stationId, channel ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS run FROM marked
), runs AS (
  SELECT stationId, channel, min(value) AS value, count(*) AS n, min(datetime) AS first_at, max(datetime) AS last_at
  FROM numbered GROUP BY stationId, channel, run
)
SELECT stationId, channel, value, n, first_at, last_at FROM runs
QUALIFY row_number() OVER (PARTITION BY stationId, channel ORDER BY n DESC, first_at) = 1"""

RAIN_ONSETS_SQL = OBSERVED_VALUES + """, rain AS (
  SELECT *, lag(value) OVER (PARTITION BY stationId ORDER BY datetime) AS before FROM measured WHERE channel = 'Rain'
), onsets AS (
  SELECT * FROM rain WHERE value > 0 AND before <= 0
)
SELECT o.stationId, o.datetime, o.value, t.value, t.datetime, h.value, h.datetime FROM onsets o
ASOF LEFT JOIN (SELECT * FROM measured WHERE channel = 'TD') t ON o.stationId = t.stationId AND o.datetime > t.datetime
ASOF LEFT JOIN (SELECT * FROM measured WHERE channel = 'RH') h ON o.stationId = h.stationId AND o.datetime > h.datetime"""

HOURLY_SERIES_SQL = OBSERVED_VALUES + """, held AS (
  SELECT *, least(datetime + INTERVAL 1 HOUR, coalesce(lead(datetime) OVER (
    PARTITION BY stationId, channel ORDER BY datetime), TIMESTAMP '9999-01-01')) AS until
  FROM measured WHERE channel NOT IN ('WD', 'WDmax', 'Time')
), cells AS (
  SELECT *, date_trunc('hour', datetime) AS hour FROM held
  UNION ALL SELECT *, date_trunc('hour', datetime) + INTERVAL 1 HOUR FROM held
), parts AS (
  SELECT *, epoch_us(least(until, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(datetime, hour)) AS us FROM cells
)
SELECT stationId, channel, hour, sum(value * us) / sum(us), sum(us) / 1e6 FROM parts WHERE us > 0 GROUP BY ALL"""

DAILY_WEATHER_SQL = OBSERVED_VALUES + """, days AS (
  SELECT DISTINCT stationId, CAST(datetime AS DATE) AS day FROM wide
), summed AS (
  SELECT stationId, CAST(datetime AS DATE) AS day, min(value) FILTER (channel = 'TDmin') AS low, max(value) FILTER (channel = 'TDmax') AS high,
         sum(value) FILTER (channel = 'Rain') AS rain, avg(value) FILTER (channel = 'RH') AS humidity
  FROM measured GROUP BY ALL
), gusts AS (
  SELECT g.*, d.value AS direction, CAST(g.datetime AS DATE) AS day FROM (SELECT * FROM measured WHERE channel = 'WSmax') g
  LEFT JOIN (SELECT * FROM measured WHERE channel = 'WDmax') d USING (stationId, datetime)
  QUALIFY row_number() OVER (PARTITION BY g.stationId, CAST(g.datetime AS DATE) ORDER BY g.value DESC, g.datetime) = 1
)
SELECT stationId, day, low, high, rain, humidity, value, datetime, direction
FROM days LEFT JOIN summed USING (stationId, day) LEFT JOIN gusts USING (stationId, day)"""

# The same steps as for first samples, over each later one.
_LATER_SAMPLES = TIMED_READING_STEPS.replace(
    """json_extract(data, '$[0]') END AS sample
  FROM messages""",
    """json_extract(data, '$[0]') END AS sample
  FROM (SELECT * REPLACE (json_array(element) AS data) FROM (
    SELECT *, unnest(CAST(data AS JSON[])[2:]) AS element FROM messages))""",
)
RECOVERED_SAMPLES_SQL = OBSERVED_VALUES + ", later AS (WITH " + WIRE_OBJECTS + _LATER_SAMPLES + f"""
  SELECT stationId, {_instant('datetime')} AS datetime, channel, value, "timestamp" AS sent FROM verified
)
SELECT stationId, datetime, channel, value FROM later
WHERE stationId IS NOT NULL AND datetime IS NOT NULL AND (stationId, datetime, channel) NOT IN (SELECT (stationId, datetime, channel) FROM vals)
QUALIFY row_number() OVER (PARTITION BY stationId, datetime, channel ORDER BY sent DESC, value DESC) = 1"""

_LOST_UNLESS = {
    "integer": "json_type(value) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647",
    "double": "json_type(value) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR CAST(value AS VARCHAR) = '\"NaN\"'",
    "boolean": "json_type(value) = 'BOOLEAN'",
    "array": "json_type(value) = 'ARRAY'",
    "string": "true",
}
_LEVELS = {"envelope": ENVELOPE, "sample": SAMPLE, "channel": CHANNEL}
SCHEMA_DRIFT_SQL = "WITH " + WIRE_OBJECTS + """, envelope AS (
  SELECT j AS o FROM docs WHERE is_object
), sample AS (
  SELECT * FROM (SELECT unnest(CAST(CASE WHEN json_type(o, '$.data') = 'ARRAY' THEN json_extract(o, '$.data') END AS JSON[])) AS o FROM envelope)
  WHERE json_type(o) = 'OBJECT'
), channel AS (
  SELECT * FROM (SELECT unnest(CAST(CASE WHEN json_type(o, '$.channels') = 'ARRAY' THEN json_extract(o, '$.channels') END AS JSON[])) AS o FROM sample)
  WHERE json_type(o) = 'OBJECT'
), fields AS (""" + " UNION ALL ".join(
    f"SELECT '{level}' AS level, e.key AS field, e.value AS value FROM (SELECT unnest(map_entries(CAST(o AS MAP(VARCHAR, JSON)))) AS e FROM {level})"
    for level in _LEVELS
) + "), judged AS (SELECT *, coalesce(json_type(value), 'NULL') = 'NULL' AS none, CASE level || ' ' || field " + " ".join(
    f"WHEN '{level} {field.name}' THEN {_LOST_UNLESS[field.dataType.typeName()]}" for level, schema in _LEVELS.items() for field in schema
) + """ END AS kept FROM fields)
SELECT level, field, level || ' ' || field IN (KNOWN) AS known, count(*), count(*) FILTER (none), count(*) FILTER (NOT none AND NOT coalesce(kept, false))
FROM judged GROUP BY ALL""".replace("KNOWN", ", ".join(f"'{level} {field.name}'" for level, schema in _LEVELS.items() for field in schema))

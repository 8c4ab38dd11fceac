"""Fixed schemas of station messages and of the readings made from them.

Schemas are declared, never inferred: inference would cost an extra pass over the
input and would let one odd message change the type of a column for everybody.
"""

from pyspark.sql import types as T

# One sensor measurement inside a sample, with its quality flags.
CHANNEL = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

# One timestamped set of channels. ``datetime`` is kept as the station wrote it.
SAMPLE = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("channels", T.ArrayType(CHANNEL)),
    ]
)

# One message ("envelope") from a station: its id and an ordered list of samples.
ENVELOPE = T.StructType(
    [
        T.StructField("stationId", T.IntegerType()),
        T.StructField("data", T.ArrayType(SAMPLE)),
    ]
)

# The part of an envelope that verification reads. Parsing against this narrower
# schema yields the same values for these fields, while the parser skips the
# identifiers and free-text descriptions instead of materialising them.
VERIFY_CHANNEL = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
    ]
)
VERIFY_ENVELOPE = T.StructType(
    [
        T.StructField("stationId", T.IntegerType()),
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("datetime", T.StringType()),
                        T.StructField("channels", T.ArrayType(VERIFY_CHANNEL)),
                    ]
                )
            ),
        ),
    ]
)

# A flat reading: one channel of a message's first sample, flags included.
READING = T.StructType(
    [
        T.StructField("stationId", T.IntegerType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
    ]
)

# A reading that passed verification, without its flags.
VERIFIED = T.StructType(
    [
        T.StructField("stationId", T.IntegerType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Raw payload text, as archived and as published on a topic.
PAYLOAD = T.StructType([T.StructField("value", T.StringType())])

# A record of the raw topic, in the message bus's own column order.
WIRE_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Channel names a reading must carry to be verified, matched exactly (case and
# spaces count). Note ``Ws10mm`` beside ``WS1mm``: both spellings are as sent.
CHANNELS = (
    "BP", "DiffR", "Grad", "NIP", "Rain", "RH", "STDwd", "TD", "TDmax",
    "TDmin", "TG", "Time", "WD", "WDmax", "WS", "Ws10mm", "WS1mm", "WSmax",
)

# The status code of a measurement the station itself considers good.
STATUS_OK = 1

# The value stations send when a sensor has no measurement; verification keeps it.
SENTINEL_VALUE = -9999.0

"""Avro messages as the capture publishes them, and their decoding.

A message value is a 5-byte frame header (a zero byte, then the schema id as 4 big-endian bytes)
followed by an Avro binary body. Longs are zig-zag varints; an optional string is a union branch
(0 = null, 1 = string) followed, for a string, by its UTF-8 length and bytes.

Encoding is built from Spark's own binary and bit expressions, so it runs in generated JVM code.
Decoding walks variable-length fields; Spark has no built-in for it without the Avro package, so
it is a small Arrow-batched pandas UDF over the value column.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The decoders run on executors. Their code travels with the tasks (serialized by value), so
# executors need pandas and PySpark but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Registry id of the posts record schema and of the one-long count record schema.
SCHEMA_ID = 1

# Writer schema of the captured posts record (record `tweets`).
TWEET_RECORD_SCHEMA = (
    '{"type": "record", "name": "tweets", "fields": ['
    '{"name": "id", "type": "long"}, '
    '{"name": "text", "type": ["null", "string"]}, '
    '{"name": "language", "type": ["null", "string"]}, '
    '{"name": "source", "type": ["null", "string"]}, '
    '{"name": "datetime", "type": ["null", "string"]}]}'
)

_MAX_VARINT_BYTES = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zigzag(n: Column) -> Column:
    """Zig-zag map of a signed long: 0, -1, 1, -2 ... become 0, 1, 2, 3 ..."""
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint(z: Column) -> Column:
    """Little-endian base-128 encoding of a long read as 64 unsigned bits, as binary.

    Byte i holds bits 7i..7i+6 and has its high bit set when higher bits remain; it is present
    when i is 0 or any bit from 7i up is set.
    """
    rest = [F.shiftrightunsigned(z, 7 * i) for i in range(_MAX_VARINT_BYTES)]
    parts = []
    for i in range(_MAX_VARINT_BYTES):
        # The tenth byte holds the last bit; no byte follows it (a shift by 70 would wrap to 6).
        last = i == _MAX_VARINT_BYTES - 1
        more = F.lit(0) if last else F.when(rest[i + 1] != 0, F.lit(0x80)).otherwise(F.lit(0))
        byte = F.lpad(F.hex(rest[i].bitwiseAND(F.lit(0x7F)).bitwiseOR(more)), 2, "0")
        parts.append(byte if i == 0 else F.when(rest[i] != 0, byte).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def avro_long(n: Column | str) -> Column:
    """Avro binary encoding of a long."""
    return varint(zigzag(_col(n).cast("long")))


def avro_optional_string(s: Column | str) -> Column:
    """Avro binary encoding of a ["null", "string"] union value."""
    c = _col(s)
    return F.when(c.isNull(), F.unhex(F.lit("00"))).otherwise(
        F.concat(F.unhex(F.lit("02")), avro_long(F.octet_length(c)), c.cast("binary"))
    )


def framed(body: Column, schema_id: int = SCHEMA_ID) -> Column:
    """Prefix an Avro body with the zero byte and the 4-byte big-endian schema id."""
    return F.concat(F.unhex(F.lit(f"00{schema_id:08X}")), body)


def tweet_avro_value(
    id: Column | str = "id",
    text: Column | str = "text",
    language: Column | str = "language",
    source: Column | str = "source",
    datetime: Column | str = "datetime",
    schema_id: int = SCHEMA_ID,
) -> Column:
    """The framed Avro message value of one posts-table row."""
    body = F.concat(
        avro_long(id),
        avro_optional_string(text),
        avro_optional_string(language),
        avro_optional_string(source),
        avro_optional_string(datetime),
    )
    return framed(body, schema_id)


def count_avro_value(count: Column | str, schema_id: int = SCHEMA_ID) -> Column:
    """The framed Avro value of a one-long count record; null (a tombstone) for a null count."""
    c = _col(count)
    return F.when(c.isNotNull(), framed(avro_long(c), schema_id))


# --- decoding ---------------------------------------------------------------------------------

DECODED_TWEET = StructType(
    [StructField("status", StringType()), StructField("id", LongType())]
    + [StructField(name, StringType()) for name in ("text", "language", "source", "datetime")]
)


class _BadBody(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i in range(_MAX_VARINT_BYTES):
        if pos >= len(buf):
            raise _BadBody
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << (7 * i)
        if b < 0x80:
            if value >> 64:
                raise _BadBody
            return (value >> 1) ^ -(value & 1), pos
    raise _BadBody


def decode_tweet_message(value: bytes | None, schema_id: int = SCHEMA_ID) -> tuple:
    """Decode one framed posts message to (status, id, text, language, source, datetime).

    status is None for a decodable message, 'bad_frame' when the header is missing or wrong and
    'bad_body' when the body is not exactly one posts record.
    """
    empty = (None, None, None, None, None)
    if value is None or len(value) < 5 or value[0] != 0 or int.from_bytes(value[1:5], "big") != schema_id:
        return ("bad_frame", *empty)
    try:
        record_id, pos = _read_long(value, 5)
        fields = []
        for _ in range(4):
            branch, pos = _read_long(value, pos)
            if branch == 0:
                fields.append(None)
            elif branch == 1:
                size, pos = _read_long(value, pos)
                if size < 0 or pos + size > len(value):
                    raise _BadBody
                fields.append(value[pos : pos + size].decode("utf-8"))
                pos += size
            else:
                raise _BadBody
        if pos != len(value):
            raise _BadBody
    except (_BadBody, UnicodeDecodeError):
        return ("bad_body", *empty)
    return (None, record_id, *fields)


@pandas_udf(DECODED_TWEET)
def _decode_tweet_values(values: pd.Series) -> pd.DataFrame:
    rows = [decode_tweet_message(None if v is None else bytes(v)) for v in values]
    columns = list(zip(*rows)) if rows else [()] * 6
    # Ids are built as nullable 64-bit integers directly; a float column would round large ids.
    return pd.DataFrame(
        {
            "status": pd.Series(columns[0], dtype=object),
            "id": pd.array(columns[1], dtype="Int64"),
            "text": pd.Series(columns[2], dtype=object),
            "language": pd.Series(columns[3], dtype=object),
            "source": pd.Series(columns[4], dtype=object),
            "datetime": pd.Series(columns[5], dtype=object),
        }
    )


# Marked non-deterministic so that the optimizer never copies the call into a pushed-down filter,
# which would decode every message twice.
_decode_tweet_once = _decode_tweet_values.asNondeterministic()


def decode_tweet_value(value: Column | str) -> Column:
    """Struct (status, id, text, language, source, datetime) decoded from a framed message value."""
    return _decode_tweet_once(_col(value))


def decode_count_message(value: bytes | None, schema_id: int = SCHEMA_ID) -> tuple:
    """Decode one framed count message to (status, count); a tombstone (null value) is
    (None, None)."""
    if value is None:
        return (None, None)
    if len(value) < 5 or value[0] != 0 or int.from_bytes(value[1:5], "big") != schema_id:
        return ("bad_frame", None)
    try:
        count, pos = _read_long(value, 5)
    except _BadBody:
        return ("bad_body", None)
    return (None, count) if pos == len(value) else ("bad_body", None)


DECODED_COUNT = StructType([StructField("status", StringType()), StructField("count", LongType())])


@pandas_udf(DECODED_COUNT)
def _decode_count_values(values: pd.Series) -> pd.DataFrame:
    rows = [decode_count_message(None if v is None else bytes(v)) for v in values]
    columns = list(zip(*rows)) if rows else [(), ()]
    return pd.DataFrame({"status": pd.Series(columns[0], dtype=object), "count": pd.array(columns[1], dtype="Int64")})


def decode_count_value(value: Column | str) -> Column:
    """Struct (status, count) decoded from a framed count message value (count null for a tombstone)."""
    return _decode_count_values.asNondeterministic()(_col(value))

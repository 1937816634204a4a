"""Declared schemas of the tables and topics the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The posts table: a serial id and four text columns; datetime is the insert time as text.
TWEETS = StructType([
    StructField("id", LongType(), False),
    StructField("text", StringType()),
    StructField("language", StringType()),
    StructField("source", StringType()),
    StructField("datetime", StringType()),
])

# The counts table: one row per language that passed the threshold.
COUNTS = StructType([
    StructField("language", StringType(), False),
    StructField("count", LongType()),
])

# The word-count table: the latest word count per language, keyed by language.
WORD_COUNT = StructType([
    StructField("language", StringType(), False),
    StructField("words", LongType()),
    StructField("created_at", StringType()),
])

# A topic record as a consumer receives it.
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# Landed CSV files as read: one row per record, fields after CSV unquoting.
CSV_RECORDS = StructType([
    StructField("file_name", StringType()),
    StructField("record_no", LongType()),
    StructField("fields", ArrayType(StringType())),
])

# Messages landed from the live feed.
FEED_MESSAGES = StructType([
    StructField("timetoken", LongType()),
    StructField("channel", StringType()),
    StructField("payload", StringType()),
])

# Stored capture progress, one row per capture connector.
CAPTURE_STATE = StructType([
    StructField("connector", StringType()),
    StructField("table_name", StringType()),
    StructField("last_id", LongType()),
    StructField("committed_at", TimestampType()),
])

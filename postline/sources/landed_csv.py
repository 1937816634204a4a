"""Landed CSV files read into records: (file_name, record_no, fields).

Files held as rows of a table are split whole by `split_csv_files`, with every field and blank record. For
files in a folder, `read_landed_csv` and the stream use Spark's own reader, which keeps less:

Files are read with Spark's CSV source in multi-line mode: quoted fields may hold commas, doubled
quotes and line breaks, and a backslash is an ordinary character. The schema has the twelve
columns ingest needs plus the malformed-record column, which Spark fills with the raw record text
whenever a record has another number of fields. The field list of a record is:

- twelve or more fields: its first twelve fields (all that ingest reads), empty ones as '';
- fewer fields: exactly its fields, counted from the raw text (commas outside quoted parts).

A multi-line CSV file cannot be split, so each file is read by one task and records are numbered
with a per-file window. Spark's reader skips blank lines, so blank records never appear; a file's
header is record 0.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postline.operators.ingest import MIN_FIELDS
from postline.schemas import CSV_RECORDS

_RAW = "_raw_record"
SCHEMA = StructType([StructField(f"_c{i}", StringType()) for i in range(MIN_FIELDS)] + [StructField(_RAW, StringType())])
OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _RAW,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _field_count(raw: Column) -> Column:
    unquoted = F.regexp_replace(raw, r'"(?:[^"]|"")*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _fields() -> Column:
    values = F.array(*[F.coalesce(F.col(f"_c{i}"), F.lit("")) for i in range(MIN_FIELDS)])
    n = F.when(F.col(_RAW).isNull(), F.lit(MIN_FIELDS)).otherwise(F.least(_field_count(F.col(_RAW)), F.lit(MIN_FIELDS)))
    return F.slice(values, 1, n)


def records_of(rows: DataFrame, file_col: Column) -> DataFrame:
    """Number the parsed rows of whole files and shape them as records."""
    tagged = rows.select(file_col.alias("file_name"), F.monotonically_increasing_id().alias("_pos"), _fields().alias("fields"))
    w = Window.partitionBy("file_name").orderBy("_pos")
    return tagged.select("file_name", (F.row_number().over(w) - 1).cast("long").alias("record_no"), "fields")


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files under `path`, header included as record 0."""
    rows = spark.read.schema(SCHEMA).options(**OPTIONS).csv(path)
    return records_of(rows, F.col("_metadata.file_path"))


def landed_csv_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Parsed rows of CSV files landing under `path`, with their file, as a stream; each micro-batch
    holds whole files and becomes records with `records_of_batch`."""
    stream = spark.readStream.schema(SCHEMA).options(**OPTIONS).option("maxFilesPerTrigger", max_files_per_trigger).csv(path)
    return stream.select("*", F.col("_metadata.file_path").alias("_file"))


def records_of_batch(batch: DataFrame) -> DataFrame:
    """Records (file_name, record_no, fields) of one micro-batch of `landed_csv_stream`."""
    return records_of(batch, F.col("_file"))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file_name", pa.string()), ("record_no", pa.int64()), ("fields", pa.list_(pa.string()))])
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            text = (content.as_py() or b"").decode("utf-8", "replace").replace("\r\n", "\n").replace("\r", "\n")
            records = []
            for number, fields in enumerate(csv.reader(io.StringIO(text))):
                records.append({"file_name": name, "record_no": number, "fields": fields})
                if len(records) == 5000:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records = []
            yield pa.RecordBatch.from_pylist(records, schema)


def split_csv_files(files: DataFrame) -> DataFrame:
    """Records of CSV files given as rows (file_name, content as UTF-8 bytes), line ends turned into LF.

    A blank line is a record without fields. Every file is split by one task, as quoted line breaks demand.
    """
    return files.select("file_name", "content").mapInArrow(_split, CSV_RECORDS)

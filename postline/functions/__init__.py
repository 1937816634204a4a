"""Column expressions shared by batch and streaming jobs; all run inside the JVM except the
Avro body decoder, an Arrow-batched pandas UDF."""

from postline.functions.text import UNKNOWN, WORD_PATTERN, normalize_field, word_bucket, word_count
from postline.functions.times import TIME_TEXT_PATTERN, parse_time, render_time, utc_day, utc_hour

__all__ = [
    "UNKNOWN",
    "WORD_PATTERN",
    "TIME_TEXT_PATTERN",
    "normalize_field",
    "word_count",
    "word_bucket",
    "parse_time",
    "render_time",
    "utc_day",
    "utc_hour",
]

"""Self-describing JSON envelopes of word-count messages, and their validation.

A word-count message value is {"schema": {...}, "payload": {"words": W, "created_at": T}}, where
the schema part describes the payload (an int64 and a string, both declared non-optional).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Payload description carried by every word-count message, as it appears in the JSON.
ENVELOPE_SCHEMA_JSON = (
    '{"type": "struct", "fields": ['
    '{"type": "int64", "optional": "false", "field": "words"}, '
    '{"type": "string", "optional": "false", "field": "created_at"}]}'
)

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _schema_struct() -> Column:
    def field(kind: str, name: str) -> Column:
        return F.struct(F.lit(kind).alias("type"), F.lit("false").alias("optional"), F.lit(name).alias("field"))

    return F.struct(
        F.lit("struct").alias("type"),
        F.array(field("int64", "words"), field("string", "created_at")).alias("fields"),
    )


def word_count_envelope(words: Column | str, created_at: Column | str) -> Column:
    """JSON text of the envelope around (words, created_at)."""
    payload = F.struct(_col(words).cast("long").alias("words"), _col(created_at).alias("created_at"))
    return F.to_json(
        F.struct(_schema_struct().alias("schema"), payload.alias("payload")),
        {"ignoreNullFields": "false"},
    )


# The text is parsed as the first element of a list that ends with a marker: text after the value would
# push the marker out of its place.
_END = "end-of-text"
_ROOT = "$[0]"


def parsed_json(text: Column | str) -> Column:
    """JSON text as a variant for `word_count_record` and `feed_payload`; null if it is not JSON.

    Compute it in a step of its own: those functions read it many times.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]')))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Have the session read JSON objects that repeat a key (the last value stands), as JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, _ROOT + path, "variant"))


def _is_object(v: Column) -> Column:
    alone = (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.coalesce(alone & _type_of(v, "").startswith("OBJECT"), F.lit(False))


def word_count_record(key: Column | str, value: Column | str, parsed: Column | None = None) -> Column:
    """Validate and unwrap a word-count topic record; `parsed` may hold `parsed_json` of the value's text.

    Returns a struct (reason, language, words, created_at). reason is null for a valid record,
    else the first failing check: 'null_key'; 'bad_json' (value null, not UTF-8 or not a JSON
    object); 'no_schema'; 'no_payload' (absent or not an object); 'bad_words' (absent, null or not
    an integer that fits 64 bits); 'bad_created_at' (absent, null or not a string).
    """
    k, raw = _col(key), _col(value)
    text = raw.cast("string")
    v = parsed_json(text) if parsed is None else parsed
    is_object = _is_object(v) & F.is_valid_utf8(text)
    has_schema = F.try_variant_get(v, _ROOT + ".schema", "variant").isNotNull()
    payload_is_object = F.coalesce(_type_of(v, ".payload").startswith("OBJECT"), F.lit(False))
    words_type = _type_of(v, ".payload.words")
    words = F.try_variant_get(v, _ROOT + ".payload.words", "bigint")
    # 12.0 is stored as a whole decimal, so decimals must also be written as plain digits.
    whole_decimal = (
        words_type.startswith("DECIMAL(")
        & words_type.endswith(",0)")
        & F.get_json_object(text, "$.payload.words").rlike(r"^-?[0-9]+$")
    )
    words_ok = F.coalesce((words_type.isin(*_INTEGER_TYPES) | whole_decimal) & words.isNotNull(), F.lit(False))
    created_ok = F.coalesce(_type_of(v, ".payload.created_at") == "STRING", F.lit(False))
    reason = (
        F.when(k.isNull(), "null_key")
        .when(~is_object, "bad_json")
        .when(~has_schema, "no_schema")
        .when(~payload_is_object, "no_payload")
        .when(~words_ok, "bad_words")
        .when(~created_ok, "bad_created_at")
    )
    return F.struct(
        reason.alias("reason"),
        k.cast("string").alias("language"),
        words.alias("words"),
        F.try_variant_get(v, _ROOT + ".payload.created_at", "string").alias("created_at"),
    )


def feed_payload(payload: Column | str, parsed: Column | None = None) -> Column:
    """Validate and unwrap a live-feed message payload; `parsed` may hold its `parsed_json`.

    Returns a struct (reason, text, lang, source). A payload is valid when it is a JSON object
    whose text, lang and source are each a string, null or absent. reason is 'not_json' when the
    payload is not a JSON object and 'bad_field' when one of those has another JSON type.
    """
    v = parsed_json(payload) if parsed is None else parsed

    def ok(path: str) -> Column:
        kind = _type_of(v, path)
        return kind.isNull() | kind.isin("STRING", "VOID")

    reason = F.when(~_is_object(v), "not_json").when(~(ok(".text") & ok(".lang") & ok(".source")), "bad_field")
    return F.struct(
        reason.alias("reason"),
        F.try_variant_get(v, _ROOT + ".text", "string").alias("text"),
        F.try_variant_get(v, _ROOT + ".lang", "string").alias("lang"),
        F.try_variant_get(v, _ROOT + ".source", "string").alias("source"),
    )

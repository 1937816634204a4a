"""Column functions against hand-written rows and independent Python versions."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postline.functions.avro import count_avro_value, decode_tweet_message, tweet_avro_value
from postline.functions.envelope import ENVELOPE_SCHEMA_JSON, feed_payload, word_count_envelope, word_count_record
from postline.functions.text import normalize_field, word_bucket, word_count
from postline.functions.times import parse_time, render_time, utc_day, utc_hour

# Posts written for these tests; <XXXX> escapes of the fixtures are spelled out as \u escapes.
GOLDEN_WORDS = [
    ("hello world", 2),
    ("hola", 1),
    ("  two   spaces ", 2),
    ("bonjour\u00a0le monde", 3),
    ("", 0),
    ("a\tb\nc", 3),
    ('uno, "dos" tres', 3),
    ("   ", 0),
    ("c:\\", 1),
    ("日本語のテキスト", 1),
    ("a\u001fb", 2),
    ("a\u200bb", 1),
    ("oui", 1),
    ("x \U0001F600 y", 3),
    ("si si", 2),
    ("un deux", 2),
    ("a\u3000b", 2),
    ("a b c d", 4),
    ("fin", 1),
    ("one two three four five", 5),
    (None, None),
]


def test_word_count_golden(spark):
    df = spark.createDataFrame([(t,) for t, _ in GOLDEN_WORDS], "text string")
    got = [r[0] for r in df.select(word_count("text")).collect()]
    assert got == [w for _, w in GOLDEN_WORDS]


@settings(max_examples=30, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=40), min_size=1, max_size=20))
def test_word_count_matches_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(word_count("text")).collect()]
    assert got == [len(t.split()) for t in texts]


def test_normalize_field_fills_only_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("EN",), ("en ",), ("Unknown",)], "v string")
    got = [r[0] for r in df.select(normalize_field("v")).collect()]
    assert got == ["Unknown", "Unknown", " ", "EN", "en ", "Unknown"]


def test_word_bucket_doubling_scale(spark):
    df = spark.createDataFrame([(n,) for n in [0, 1, 2, 3, 4, 7, 8, 1023, 1024]], "w long")
    got = [r[0] for r in df.select(word_bucket("w")).collect()]
    assert got == [0, 1, 2, 2, 3, 3, 4, 10, 11]


TIME_CASES = [
    ("2024-01-01 00:00:00+00", dt.datetime(2024, 1, 1), "2024-01-01 00:00:00+00"),
    ("2024-01-01 00:00:00.1+00", dt.datetime(2024, 1, 1, 0, 0, 0, 100000), "2024-01-01 00:00:00.1+00"),
    ("2024-01-01 00:00:00.123456+00", dt.datetime(2024, 1, 1, 0, 0, 0, 123456), "2024-01-01 00:00:00.123456+00"),
    ("2024-01-01 05:30:00+05:30", dt.datetime(2024, 1, 1), "2024-01-01 00:00:00+00"),
    ("2024-01-01 05:30:00.25-03", dt.datetime(2024, 1, 1, 8, 30, 0, 250000), "2024-01-01 08:30:00.25+00"),
    ("2026-03-02 00:00:00.1+00", dt.datetime(2026, 3, 2, 0, 0, 0, 100000), "2026-03-02 00:00:00.1+00"),
    ("junk", None, None),
    ("now", None, None),
    ("2024-01-01T00:00:00+00", None, None),
    ("2024-01-01 00:00:00", None, None),
    ("2024-01-01 00:00:00.1234567+00", None, None),
    (None, None, None),
]


def test_parse_and_render_time(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIME_CASES], "t string")
    rows = df.select(parse_time("t").alias("p"), render_time(parse_time("t")).alias("r")).collect()
    assert [r["p"] for r in rows] == [p for _, p, _ in TIME_CASES]
    assert [r["r"] for r in rows] == [r for _, _, r in TIME_CASES]
    again = spark.createDataFrame([(r["r"],) for r in rows], "t string")
    assert [r[0] for r in again.select(render_time(parse_time("t"))).collect()] == [r["r"] for r in rows]


def test_day_and_hour_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-01-01 23:30:00-03",)], "t string")
        row = df.select(utc_day(parse_time("t")).alias("d"), render_time(utc_hour(parse_time("t"))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == dt.date(2024, 1, 2)
    assert row["h"] == "2024-01-02 02:00:00+00"


# --- Avro -------------------------------------------------------------------------------------


def _varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & (2**64 - 1)
    out = bytearray()
    while True:
        if z >> 7:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


def _encode(record: tuple) -> bytes:
    body = _varint(record[0])
    for s in record[1:]:
        if s is None:
            body += b"\x00"
        else:
            raw = s.encode("utf-8")
            body += b"\x02" + _varint(len(raw)) + raw
    return b"\x00\x00\x00\x00\x01" + body


def test_count_record_bytes(spark):
    df = spark.createDataFrame([(6,), (7,), (64,), (300,), (None,)], "n long")
    got = [r[0] for r in df.select(count_avro_value("n")).collect()]
    head = b"\x00\x00\x00\x00\x01"
    assert got == [head + b"\x0c", head + b"\x0e", head + b"\x80\x01", head + b"\xd8\x04", None]


records = st.tuples(
    st.one_of(st.integers(min_value=-(2**63), max_value=2**63 - 1), st.sampled_from([0, -1, 2**62, -(2**63), 2**63 - 1])),
    *[st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=300)) for _ in range(4)],
)


@settings(max_examples=25, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, min_size=1, max_size=15))
def test_avro_encoding_matches_python_encoder_and_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "id long, text string, language string, source string, datetime string")
    got = [bytes(r[0]) for r in df.select(tweet_avro_value()).collect()]
    assert got == [_encode(r) for r in rows]
    assert [decode_tweet_message(b)[1:] for b in got] == [tuple(r) for r in rows]


def test_decoder_classifies_bad_frames_and_bodies():
    good = _encode((5, "t", "en", None, "2024-01-01 00:00:00+00"))
    assert decode_tweet_message(good) == (None, 5, "t", "en", None, "2024-01-01 00:00:00+00")
    assert decode_tweet_message(None)[0] == "bad_frame"
    assert decode_tweet_message(b"\x00\x00\x00")[0] == "bad_frame"
    assert decode_tweet_message(b"\x01" + good[1:])[0] == "bad_frame"
    assert decode_tweet_message(b"\x00\x00\x00\x00\x02" + good[5:])[0] == "bad_frame"
    assert decode_tweet_message(good[:-1])[0] == "bad_body"
    assert decode_tweet_message(good + b"\x00")[0] == "bad_body"
    assert decode_tweet_message(good[:6] + b"\x04")[0] == "bad_body"


# --- JSON envelopes ---------------------------------------------------------------------------


def test_envelope_matches_expected_json(spark):
    df = spark.createDataFrame([(2, "2024-01-01 00:00:00+00")], "w long, c string")
    text = df.select(word_count_envelope("w", "c")).first()[0]
    assert json.loads(text) == {
        "schema": json.loads(ENVELOPE_SCHEMA_JSON),
        "payload": {"words": 2, "created_at": "2024-01-01 00:00:00+00"},
    }


def test_word_count_record_reasons(spark):
    ok = '{"schema": {}, "payload": {"words": 3, "created_at": "2024-01-01 00:00:00+00"}}'
    cases = [
        (b"en", ok.encode(), None),
        (None, ok.encode(), "null_key"),
        (b"en", None, "bad_json"),
        (b"en", b'{"schema": {}, "payload": {"words": 3', "bad_json"),
        (b"en", b"[1, 2]", "bad_json"),
        (b"en", b"\xff\xfe", "bad_json"),
        (b"en", b'{"payload": {"words": 3, "created_at": "x"}}', "no_schema"),
        (b"en", b'{"schema": 1, "payload": 7}', "no_payload"),
        (b"en", b'{"schema": 1}', "no_payload"),
        (b"en", b'{"schema": 1, "payload": {"created_at": "x"}}', "bad_words"),
        (b"en", b'{"schema": 1, "payload": {"words": null, "created_at": "x"}}', "bad_words"),
        (b"en", b'{"schema": 1, "payload": {"words": "3", "created_at": "x"}}', "bad_words"),
        (b"en", b'{"schema": 1, "payload": {"words": 3.0, "created_at": "x"}}', "bad_words"),
        (b"en", b'{"schema": 1, "payload": {"words": 3}}', "bad_created_at"),
        (b"en", b'{"schema": 1, "payload": {"words": 3, "created_at": 5}}', "bad_created_at"),
    ]
    df = spark.createDataFrame([(k, v) for k, v, _ in cases], "key binary, value binary")
    got = df.select(word_count_record("key", "value").alias("r")).select("r.*").collect()
    assert [r["reason"] for r in got] == [c[2] for c in cases]
    assert (got[0]["language"], got[0]["words"], got[0]["created_at"]) == ("en", 3, "2024-01-01 00:00:00+00")


def test_feed_payload_validation(spark):
    cases = [
        ('{"text": "hi", "lang": "en", "source": "web"}', None, "hi", "en", "web"),
        ('{"text": "\\u00e9t\\u00e9", "lang": null}', None, "été", None, None),
        ("{}", None, None, None, None),
        ('{"text": 5, "lang": "en"}', "bad_field", None, "en", None),
        ('{"text": "x", "source": ["a"]}', "bad_field", "x", None, None),
        ('{"text": "x"', "not_json", None, None, None),
        ('"just a string"', "not_json", None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "payload string")
    got = df.select(feed_payload("payload").alias("p")).select("p.*").collect()
    assert [r["reason"] for r in got] == [c[1] for c in cases]
    valid = [(r["text"], r["lang"], r["source"]) for r, c in zip(got, cases) if c[1] is None]
    assert valid == [c[2:] for c in cases if c[1] is None]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a b", "2024-01-01 00:00:00+00")], "text string, t string")
    plan = df.select(word_count("text"), render_time(parse_time("t")), tweet_avro_value(F.lit(1), "text", "text", "text", "t"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


@settings(max_examples=20, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2999, 12, 31)),
            st.sampled_from(["+00", "-03", "+05:30", "-11:45", "+14"]),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_render_matches_python_formatting(spark, stamps):
    def text(t: dt.datetime, offset: str) -> str:
        frac = f".{t.microsecond:06d}".rstrip("0") if t.microsecond else ""
        return t.strftime("%Y-%m-%d %H:%M:%S") + frac + offset

    def utc(t: dt.datetime, offset: str) -> dt.datetime:
        sign = 1 if offset[0] == "+" else -1
        hours, _, minutes = offset[1:].partition(":")
        return t - sign * dt.timedelta(hours=int(hours), minutes=int(minutes or 0))

    df = spark.createDataFrame([(text(t, o),) for t, o in stamps], "t string")
    got = [r[0] for r in df.select(render_time(parse_time("t"))).collect()]
    assert got == [text(utc(t, o), "+00") for t, o in stamps]


json_values = st.one_of(
    st.none(), st.booleans(), st.integers(-1000, 1000), st.text(max_size=8), st.lists(st.integers(0, 3), max_size=2)
)


@settings(max_examples=20, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.one_of(
            st.dictionaries(st.sampled_from(["text", "lang", "source", "user"]), json_values, max_size=4).map(json.dumps),
            st.text(max_size=10),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_feed_payload_matches_python_json(spark, payloads):
    def expected(p: str):
        try:
            v = json.loads(p)
        except ValueError:
            return ("not_json", None, None, None)
        if not isinstance(v, dict):
            return ("not_json", None, None, None)
        if any(k in v and v[k] is not None and not isinstance(v[k], str) for k in ("text", "lang", "source")):
            return ("bad_field",)
        return (None, v.get("text"), v.get("lang"), v.get("source"))

    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    got = df.select(feed_payload("payload").alias("p")).select("p.*").collect()
    for row, p in zip(got, payloads):
        want = expected(p)
        assert row["reason"] == want[0], p
        if want[0] is None:
            assert (row["text"], row["lang"], row["source"]) == want[1:], p


payload_values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**70), 2**70), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6),
)


@settings(max_examples=20, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.just(b"en")),
            st.one_of(
                st.fixed_dictionaries(
                    {},
                    optional={
                        "schema": st.just({"type": "struct"}),
                        "payload": st.one_of(
                            payload_values,
                            st.fixed_dictionaries({}, optional={"words": payload_values, "created_at": payload_values}),
                        ),
                    },
                ).map(lambda d: json.dumps(d).encode()),
                st.binary(max_size=12),
            ),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_word_count_record_matches_python_json(spark, records):
    def expected(key, value):
        if key is None:
            return "null_key"
        try:
            d = json.loads(value.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            return "bad_json"
        if not isinstance(d, dict):
            return "bad_json"
        if "schema" not in d:
            return "no_schema"
        p = d.get("payload")
        if not isinstance(p, dict):
            return "no_payload"
        w = p.get("words")
        if not isinstance(w, int) or isinstance(w, bool) or not -(2**63) <= w < 2**63:
            return "bad_words"
        if not isinstance(p.get("created_at"), str):
            return "bad_created_at"
        return None

    df = spark.createDataFrame(records, "key binary, value binary")
    got = [r[0] for r in df.select(word_count_record("key", "value")["reason"]).collect()]
    assert got == [expected(k, v) for k, v in records]

"""Jobs over the posts topic and the word-count topic, checked against plain-Python versions."""

from __future__ import annotations

import json

import pytest

from postline.plans import topics
from tests import brute
from tests.compare import assert_same_rows

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_tweet_log_decode(spark, folder):
    want = [
        (r["partition"], r["offset"], r["timestamp"], r["id"], r["text"], r["language"], r["source"], r["datetime"])
        for r in brute.decoded_log(folder)
        if r["status"] is None
    ]
    assert_same_rows(topics.tweet_log_decode(spark, folder).collect(), want)


def test_tweet_log_bad_records(spark, folder):
    want = []
    for r in brute.decoded_log(folder):
        reason = r["status"] or ("null_text" if r["text"] is None else "null_language" if r["language"] is None else None)
        if reason:
            want.append((r["partition"], r["offset"], reason))
    assert_same_rows(topics.tweet_log_bad_records(spark, folder).collect(), want)


def test_tweet_log_distinct(spark, folder):
    want = [
        (i, r["text"], r["language"], r["source"], r["datetime"], r["deliveries"])
        for i, r in brute.distinct_posts(folder).items()
    ]
    assert_same_rows(topics.tweet_log_distinct(spark, folder).collect(), want)


def test_redelivered_records(spark, folder):
    groups: dict[int, list[dict]] = {}
    for r in brute.decoded_log(folder):
        if r["status"] is None:
            groups.setdefault(r["id"], []).append(r)
    want = [
        (i, len(g), min(x["offset"] for x in g), max(x["offset"] for x in g), len({x["partition"] for x in g}))
        for i, g in groups.items()
        if len(g) >= 2
    ]
    assert_same_rows(topics.redelivered_records(spark, folder).collect(), want)


def test_capture_mismatches(spark, folder):
    table = {r["id"]: r for r in brute.rows(folder, "tweets")}
    want = []
    for i, r in brute.distinct_posts(folder).items():
        if i not in table:
            want.append((i, "missing", None, None))
            continue
        for f in ["text", "language", "source", "datetime"]:
            if r[f] != table[i][f]:
                want.append((i, f, r[f], table[i][f]))
    assert_same_rows(topics.capture_mismatches(spark, folder).collect(), want)


def test_capture_delay_by_day(spark, folder):
    days: dict = {}
    for r in brute.decoded_log(folder):
        if r["status"] is not None:
            continue
        t = brute.parse_time(r["datetime"])
        if t is None:
            continue
        delay = (brute.micros(r["timestamp"]) - brute.micros(t)) / 1e6
        days.setdefault(r["timestamp"].date(), []).append(delay)
    want = [(d, len(v), sum(v) / len(v), max(v)) for d, v in days.items()]
    assert_same_rows(topics.capture_delay_by_day(spark, folder).collect(), want, rel=1e-6)


def test_count_changelog(spark, folder):
    assert_same_rows(topics.count_changelog(spark, folder).collect(), brute.count_changelog(folder))


def test_count_topic_records(spark, folder):
    want = []
    for i, lang, n in brute.count_changelog(folder):
        value = None
        if n is not None:
            z = (n << 1) ^ (n >> 63)
            body = bytearray()
            while z >> 7:
                body.append((z & 0x7F) | 0x80)
                z >>= 7
            body.append(z)
            value = b"\x00\x00\x00\x00\x01" + bytes(body)
        want.append((i, lang.encode("utf-8"), value))
    assert_same_rows(topics.count_topic_records(spark, folder).collect(), want)


def test_topic_inspect(spark, folder):
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in topics.topic_inspect(spark, folder).collect()}
    want = {}
    for r in brute.decoded_log(folder):
        text = None
        if r["status"] is None:
            text = {k: r[k] for k in ["id", "text", "language", "source", "datetime"]}
        want[(r["topic"], r["partition"], r["offset"])] = (None if r["key"] is None else r["key"].decode(), text)
    for r in brute.rows(folder, "word_count_log"):
        want[(r["topic"], r["partition"], r["offset"])] = (
            None if r["key"] is None else r["key"].decode(),
            None if r["value"] is None else r["value"].decode("utf-8", "replace"),
        )
    assert got.keys() == want.keys()
    for k, (key, text) in want.items():
        assert got[k][0] == key
        if isinstance(text, dict):
            assert json.loads(got[k][1]) == text
        else:
            assert got[k][1] == text


def test_decode_word_count_log(spark, folder):
    want = [
        (r["partition"], r["offset"], r["timestamp"], r["language"], r["words"], r["created_at"])
        for r in brute.word_count_records(folder)
        if r["reason"] is None
    ]
    assert_same_rows(topics.decode_word_count_log(spark, folder).collect(), want)


def test_word_count_rejects(spark, folder):
    want = [(r["partition"], r["offset"], r["reason"]) for r in brute.word_count_records(folder) if r["reason"]]
    assert_same_rows(topics.word_count_rejects(spark, folder).collect(), want)


def test_latest_word_count(spark, folder):
    want = [
        (lang, r["words"], r["created_at"], r["partition"], r["offset"])
        for lang, r in brute.latest_word_counts(folder).items()
    ]
    assert_same_rows(topics.latest_word_count(spark, folder).collect(), want)


def test_word_count_sink(spark, folder):
    want = [(lang, w, c) for lang, (w, c) in brute.word_count_table(folder).items()]
    assert_same_rows(topics.word_count_sink(spark, folder).collect(), want)


def test_language_panel(spark, folder):
    rows = [(brute.parse_time(c), float(w) if w is not None else None, lang) for lang, (w, c) in brute.word_count_table(folder).items()]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[2].encode("utf-8")))
    want = [(i + 1, *r) for i, r in enumerate(rows[:10])]
    assert_same_rows(topics.language_panel(spark, folder).collect(), want)


def test_late_word_count_records(spark, folder):
    by_key: dict[str, list[dict]] = {}
    for r in brute.word_count_records(folder):
        if r["reason"] is None:
            by_key.setdefault(r["language"], []).append(r)
    want = []
    for lang, recs in by_key.items():
        recs.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        latest = None
        for r in recs:
            t = brute.parse_time(r["created_at"])
            if t is None:
                continue
            if latest is not None and t < latest:
                want.append((r["partition"], r["offset"], lang, r["created_at"], brute.micros(latest) - brute.micros(t)))
            latest = t if latest is None else max(latest, t)
    assert_same_rows(topics.late_word_count_records(spark, folder).collect(), want)


def test_series_current(spark, folder):
    best: dict[str, tuple] = {}
    for r in brute.word_count_records(folder):
        if r["reason"] is not None:
            continue
        t = brute.parse_time(r["created_at"])
        k = (t is not None, t or 0, r["timestamp"], r["partition"], r["offset"])
        if r["language"] not in best or k > best[r["language"]][0]:
            best[r["language"]] = (k, t, r["words"])
    want = [(m, t, w) for m, (_, t, w) in best.items()]
    assert_same_rows(topics.series_current(spark, folder).collect(), want)


def test_word_count_upsert_job_is_idempotent_and_keeps_newer_rows(spark, data_dir, scratch):
    from postline.plans.topics import upsert_word_counts
    from postline.sources.tables import read_table
    from postline.sources.versioned import BatchAppendTable, VersionedTable
    from postline.streaming.word_counts import WORD_COUNT_TABLE

    folder = f"{data_dir}/odd"
    state, log = read_table(spark, folder, "word_count_state"), read_table(spark, folder, "word_count_log")
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    upsert_word_counts(spark, state, log, table, quarantine, batch=0)
    first = sorted(map(tuple, VersionedTable(spark, table, WORD_COUNT_TABLE).read().collect()))
    # Replaying the same records as a later batch, then only the older half of them, changes nothing.
    upsert_word_counts(spark, state, log, table, quarantine, batch=1)
    older = log.where(log.timestamp < log.agg({"timestamp": "max"}).first()[0])
    upsert_word_counts(spark, state, older, table, quarantine, batch=2)
    assert sorted(map(tuple, VersionedTable(spark, table, WORD_COUNT_TABLE).read().collect())) == first
    want = [(lang, w, c) for lang, (w, c) in brute.word_count_table(folder).items()]
    assert_same_rows([t[:3] for t in first], want)
    rejected = sum(1 for r in brute.word_count_records(folder) if r["reason"])
    assert BatchAppendTable(spark, quarantine).read(batch=0).count() == rejected

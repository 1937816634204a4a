"""Plain-Python statements of what the topic jobs return, over rows read with DuckDB.

They are written straight from the definitions, row by row, to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb

TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?([+-])(\d{2})(?::(\d{2}))?$")


def rows(folder: str, table: str, columns: str = "*") -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        d = dict(zip(names, r))
        for k, v in d.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                d[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(v, (bytearray, memoryview)):
                d[k] = bytes(v)
        out.append(d)
    return out


def parse_time(s: str | None) -> dt.datetime | None:
    if s is None:
        return None
    m = TIME.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac, sign, oh, om = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    offset = dt.timedelta(hours=int(oh), minutes=int(om or 0))
    return local - offset if sign == "+" else local + offset


def micros(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def _long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            break
        if shift >= 70:
            raise ValueError
    if acc >= 2**64:
        raise ValueError
    return (acc >> 1) ^ -(acc & 1), pos


def decode(value: bytes | None):
    """('bad_frame'|'bad_body'|None, record or None)."""
    if value is None or len(value) < 5 or value[0] != 0 or value[1:5] != b"\x00\x00\x00\x01":
        return "bad_frame", None
    try:
        rid, pos = _long(value, 5)
        fields = []
        for _ in range(4):
            branch, pos = _long(value, pos)
            if branch == 0:
                fields.append(None)
            elif branch == 1:
                n, pos = _long(value, pos)
                if n < 0 or pos + n > len(value):
                    raise ValueError
                fields.append(value[pos : pos + n].decode("utf-8"))
                pos += n
            else:
                raise ValueError
        if pos != len(value):
            raise ValueError
    except (ValueError, IndexError, UnicodeDecodeError):
        return "bad_body", None
    return None, dict(zip(["id", "text", "language", "source", "datetime"], [rid, *fields]))


def decoded_log(folder: str) -> list[dict]:
    out = []
    for r in rows(folder, "tweet_log"):
        status, rec = decode(r["value"])
        out.append({**r, "status": status, **(rec or {})})
    return out


def distinct_posts(folder: str) -> dict[int, dict]:
    best: dict[int, dict] = {}
    counts: dict[int, int] = {}
    for r in decoded_log(folder):
        if r["status"] is not None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        counts[r["id"]] = counts.get(r["id"], 0) + 1
        if r["id"] not in best or k > best[r["id"]]["_k"]:
            best[r["id"]] = {**r, "_k": k}
    for i, r in best.items():
        r["deliveries"] = counts[i]
    return best


def count_changelog(folder: str) -> list[tuple]:
    by_lang: dict[str, list[int]] = {}
    for i, r in distinct_posts(folder).items():
        if r["language"] is not None:
            by_lang.setdefault(r["language"], []).append(i)
    out = []
    for lang, ids in by_lang.items():
        for n, i in enumerate(sorted(ids), start=1):
            out.append((i, lang, n if n > 5 else None))
    return out


def word_count_records(folder: str) -> list[dict]:
    out = []
    for r in rows(folder, "word_count_log"):
        reason, lang, words, created = None, None, None, None
        if r["key"] is None:
            reason = "null_key"
        else:
            lang = r["key"].decode("utf-8")
            try:
                d = json.loads(r["value"].decode("utf-8")) if r["value"] is not None else None
            except (ValueError, UnicodeDecodeError):
                d = None
            if not isinstance(d, dict):
                reason = "bad_json"
            elif "schema" not in d:
                reason = "no_schema"
            elif not isinstance(d.get("payload"), dict):
                reason = "no_payload"
            else:
                p = d["payload"]
                w = p.get("words")
                if not isinstance(w, int) or isinstance(w, bool) or not -(2**63) <= w < 2**63:
                    reason = "bad_words"
                elif not isinstance(p.get("created_at"), str):
                    reason = "bad_created_at"
                else:
                    words, created = w, p["created_at"]
        out.append({**r, "reason": reason, "language": lang, "words": words, "created_at": created})
    return out


def latest_word_counts(folder: str) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in word_count_records(folder):
        if r["reason"] is not None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["language"] not in best or k > best[r["language"]]["_k"]:
            best[r["language"]] = {**r, "_k": k}
    return best


def word_count_table(folder: str) -> dict[str, tuple]:
    table = {r["language"]: (r["words"], r["created_at"]) for r in rows(folder, "word_count_state")}
    for lang, r in latest_word_counts(folder).items():
        table[lang] = (r["words"], r["created_at"])
    return table

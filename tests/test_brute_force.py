"""Jobs without reference SQL, checked against plain-Python versions of their rules
on the small table copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from collections import defaultdict

import pandas as pd
import pytest

from tests.frames import assert_same_rows, rows_of
from touchline.plans import league as league_jobs
from touchline.plans import upkeep as upkeep_jobs
from touchline.schema import COUNT_FIELDS, ODDS_FIELDS, WIRE_FIELDS

_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
_EDGE = re.compile(r"^\s+|\s+$")


def _strip(s):
    return None if s is None else _EDGE.sub("", s)


def _to_double(text):
    if text is None:
        return None
    t = _strip(str(text))
    if not _NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _to_int(text):
    v = _to_double(text)
    if v is None or not (-2147483649 < v < 2147483648):
        return None
    return int(v)


def _date(text):
    if text is None or not _ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _decode(value: bytes | None):
    try:
        obj = json.loads(value.decode("utf-8")) if value is not None else None
    except (ValueError, UnicodeDecodeError):
        obj = None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in WIRE_FIELDS:
        raw = obj.get(f)
        if isinstance(raw, bool):
            raw = str(raw).lower()
        if f in COUNT_FIELDS:
            out[f.lower()] = _to_int(None if raw is None else (raw if isinstance(raw, str) else repr(raw)))
        elif f in ODDS_FIELDS:
            out[f.lower()] = _to_double(None if raw is None else (raw if isinstance(raw, str) else repr(raw)))
        else:
            out[f.lower()] = _json_text(raw)
    return out


@pytest.fixture(scope="module")
def messages(odd):
    return pd.read_parquet(f"{odd}/match_messages.parquet")


def test_validate_match_messages(spark, odd, messages):
    expected = []
    for p, o, v in zip(messages["partition"], messages["offset"], messages["value"]):
        d = _decode(v)
        if d is None:
            failed = ("corrupt",)
        else:
            failed = tuple(x for x, bad in [
                ("blank_team", not _strip(d["hometeam"] or "") or not _strip(d["awayteam"] or "")),
                ("bad_date", _date(d["date"]) is None)] if bad)
        expected.append((int(p), int(o), failed, not failed))
    assert_same_rows(rows_of(upkeep_jobs.validate_match_messages(spark, odd)), expected)


def test_topic_arrival_profile(spark, odd, messages):
    seen = set()
    hours = defaultdict(lambda: [0, 0, 0, set()])
    for _, m in messages.sort_values(["partition", "offset"]).iterrows():
        ts = m["timestamp"].tz_convert("UTC").tz_localize(None).to_pydatetime()
        h = hours[ts.replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1] += _decode(m["value"]) is None
        key = (m["partition"], bytes(m["key"]))
        h[2] += key in seen
        seen.add(key)
        h[3].add(bytes(m["key"]))
    expected = [(k, v[0], v[1], v[2], len(v[3])) for k, v in hours.items()]
    assert_same_rows(rows_of(upkeep_jobs.topic_arrival_profile(spark, odd)), expected)


def test_score_corrections(spark, odd, messages):
    groups = defaultdict(list)
    for p, o, v in zip(messages["partition"], messages["offset"], messages["value"]):
        d = _decode(v)
        if d is None:
            continue
        date = _date(d["date"])
        if None in (date, d["season"], d["div"], d["fthg"], d["ftag"]):
            continue
        digest = hashlib.md5("-".join(x for x in (d["season"], d["hometeam"], d["awayteam"], d["date"])
                                      if x is not None).encode()).hexdigest()
        mid = f"{digest[:8]}-{digest[8:12]}-{digest[12:16]}-{digest[16:20]}-{digest[20:]}"
        groups[(d["season"], d["div"], date, mid)].append((int(o), int(p), d["fthg"], d["ftag"]))
    expected = []
    for k, vs in groups.items():
        scores = {(h, a) for _, _, h, a in vs}
        if len(scores) >= 2:
            first, last = min(vs), max(vs)
            expected.append((*k, len(vs), len(scores), first[2], first[3], last[2], last[3]))
    assert expected, "the table promises corrected scores"
    assert_same_rows(rows_of(upkeep_jobs.score_corrections(spark, odd)), expected)


@pytest.fixture(scope="module")
def csv_rows(odd):
    return pd.read_parquet(f"{odd}/match_csv_rows.parquet")


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_csv_file_audit(spark, odd, csv_rows):
    files = defaultdict(lambda: [0] * 7)
    tail = WIRE_FIELDS[WIRE_FIELDS.index("AwayTeam") + 1:]
    for _, r in csv_rows.iterrows():
        r = {k: _none(v) for k, v in r.items()}
        f = files[r["source_file"]]
        kept = bool(_strip(r["HomeTeam"] or "")) and bool(_strip(r["AwayTeam"] or ""))
        f[0] += 1
        f[1] += kept
        f[2] += not kept
        f[3] += kept and _date(_strip(r["Date"])) is None
        f[4] += kept and any(r[c] is not None and _to_double(r[c]) is None
                             for c in COUNT_FIELDS + ODDS_FIELDS)
        f[5] += all(r[c] is None for c in tail)
        f[6] += r["Season"] is None
    expected = [(k, *v) for k, v in files.items()]
    assert_same_rows(rows_of(upkeep_jobs.csv_file_audit(spark, odd)), expected)


@pytest.mark.parametrize("text,start,end,equals", [
    ("bram UNITED", None, None, None),
    ("É", dt.date(2015, 1, 1), dt.date(2018, 12, 31), None),
    ("", dt.date(2020, 8, 8), dt.date(2020, 8, 8), {"ftr": "H"}),
    ("cald  bram", None, dt.date(2012, 6, 30), {"div": "AAA1"}),
])
def test_search_matches(spark, odd, text, start, end, equals):
    stored = pd.read_parquet(f"{odd}/stored_matches.parquet")
    tokens = [t.upper().lower() for t in text.split()]
    expected = []
    for _, r in stored.iterrows():
        r = {k: _none(v) for k, v in r.items()}
        teams = [(r["hometeam"] or "").upper().lower(), (r["awayteam"] or "").upper().lower()]
        if not all(any(t in team for team in teams) for t in tokens):
            continue
        if (start or end) and r["date"] is None:
            continue
        if start and r["date"] < start or end and r["date"] > end:
            continue
        if equals and any(r[k] != v for k, v in equals.items()):
            continue
        expected.append((r["season"], r["div"], r["date"], r["match_id"]))
    got = league_jobs.search_matches(spark, odd, text, start, end, equals)
    assert_same_rows(rows_of(got.select("season", "div", "date", "match_id")), expected)
    if text:
        swapped = league_jobs.search_matches(spark, odd, text.swapcase(), start, end, equals)
        assert swapped.count() == len(expected)

"""Column functions on hand-written values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions import (
    clean_text,
    coerce_dates,
    format_uuid,
    is_bad_number,
    label_codes,
    lenient_double,
    lenient_int,
    match_id,
    message_key,
    parse_match_date,
    result_flags,
    total_goals,
)


def _one(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_int_truncates_toward_zero(spark):
    got = _one(spark, ["1.0", " 2.9 ", "-2.9", "2", "\t7\n", "1e1", "+3"], lenient_int)
    assert got == [1, 2, -2, 2, 7, 10, 3]


def test_lenient_int_rejects_junk_and_out_of_range(spark):
    got = _one(spark, ["", "n/a", "nan", "inf", "-inf", "1d", "0x10", None, "3000000000",
                       "-2147483649", "2147483647", "1_0"], lenient_int)
    assert got == [None] * 10 + [2147483647, None]


def test_lenient_double(spark):
    got = _one(spark, ["1.75", " 0 ", "inf", "nan", "NaN", "", "abc", ".5", "5."], lenient_double)
    assert got == [1.75, 0.0, None, None, None, None, None, 0.5, 5.0]


def test_plain_numbers_are_read_like_padded_ones(spark):
    texts = ["007", "1.50", "123456789.123456789", "1234567890123", "2\n", "3\u0085", "\u20034", "5.", "6d", "7 8", "\u0669"]
    padded = _one(spark, [f" {t}" for t in texts], lenient_double)
    assert _one(spark, texts, lenient_double) == padded
    assert padded == [7.0, 1.5, 123456789.123456789, 1234567890123.0, 2.0, 3.0, 4.0, 5.0, None, None, None]


def test_bad_number_only_for_present_text(spark):
    got = _one(spark, [None, "", " ", "2", "x", "inf"], is_bad_number)
    assert got == [False, True, True, False, True, True]


def test_clean_text_strips_all_white_space(spark):
    got = _one(spark, ["  Alpha\t", None, "  ", "Gamma  Delta", "Ünïcode "], clean_text)
    assert got == ["Alpha", "", "", "Gamma  Delta", "Ünïcode"]


def test_parse_match_date_is_strict(spark):
    got = _one(spark, ["2019-08-10", "14/08/93", "2023-02-30", "2020-1-5", "", None,
                       "2019-08-10 ", "2020-02-29"], parse_match_date)
    assert got == [dt.date(2019, 8, 10), None, None, None, None, None, None, dt.date(2020, 2, 29)]


def test_coerce_dates_takes_first_format_that_parses(spark):
    def expr(c):
        return coerce_dates(c, ("yyyy-MM-dd", "dd/MM/yy"))

    got = _one(spark, ["2019-08-10", "14/08/93", "junk"], expr)
    assert got == [dt.date(2019, 8, 10), dt.date(1993, 8, 14), None]


def test_match_id_of_known_match(spark):
    df = spark.createDataFrame([("2019/2020", "Alpha", "Beta", "2019-08-10")],
                               "season string, hometeam string, awayteam string, date string")
    assert df.select(match_id()).first()[0] == "33c885dc-eca2-4348-bf42-79614647aff3"


def test_match_id_of_all_null_parts_hashes_empty_text(spark):
    df = spark.createDataFrame([(None, None, None, None)],
                               "season string, hometeam string, awayteam string, date string")
    assert df.select(match_id()).first()[0] == "d41d8cd9-8f00-b204-e980-0998ecf8427e"


def test_format_uuid(spark):
    got = _one(spark, ["D41D8CD98F00B204E9800998ECF8427E", "z" * 32, None, "short"], format_uuid)
    assert got == ["d41d8cd9-8f00-b204-e980-0998ecf8427e", None, None, "short"]


def test_message_key_keeps_empty_date(spark):
    df = spark.createDataFrame([("", "Alpha", "Beta")], "d string, h string, a string")
    assert df.select(message_key("d", "h", "a")).first()[0] == "_Alpha_Beta"


def test_result_flags_are_exact_and_never_null(spark):
    df = spark.createDataFrame([("H",), ("h",), ("",), (None,), ("A",), ("D",)], "ftr string")
    flags = result_flags("ftr")
    got = [tuple(r) for r in df.select(flags["homewinflag"], flags["awaywinflag"],
                                       flags["drawflag"]).collect()]
    assert got == [(1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1)]


def test_total_goals_is_null_when_a_side_is_unknown(spark):
    df = spark.createDataFrame([(2, None), (2, 1)], "fthg int, ftag int")
    assert [r[0] for r in df.select(total_goals()).collect()] == [None, 3]


def test_label_codes(spark):
    got = _one(spark, ["H", "A", "D", "", "h", None], label_codes)
    assert got == ["Home Win", "Away Win", "Draw", None, None, None]
    passing = _one(spark, ["H", "hf"], lambda c: label_codes(c, {"H": "Home"}, pass_through=True))
    assert passing == ["Home", "hf"]


_NUMBER_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _python_int(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not _NUMBER_TEXT.match(t):
        return None
    v = float(t)
    if not math.isfinite(v) or not -2147483649 < v < 2147483648:
        return None
    return int(v)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(
    st.none(),
    st.text(alphabet=" \t+-.e0123456789", max_size=8),
    st.from_regex(r"[ \t\n]?[+-]?[0-9]{1,12}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[ \t]?",
                  fullmatch=True),
    st.sampled_from(["inf", "nan", "1d", "n/a", "", "2147483647.9", "-2147483648.5"]),
), min_size=1, max_size=40))
def test_lenient_int_matches_python(spark, texts):
    """Property: Spark's lenient int equals the same rule written in Python."""
    got = _one(spark, texts, lenient_int)
    assert got == [_python_int(t) for t in texts]

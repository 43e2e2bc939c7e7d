"""Scalar functions on small hand-built rows, including awkward values."""

from __future__ import annotations

import contextlib
import datetime
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from quarry.functions import (
    DAY_FIRST,
    MONTH_FIRST,
    first_token,
    integer_error,
    iso_date,
    parse_date,
    parse_date_lenient,
    parse_date_strict,
    parse_integer,
    parse_price,
    regex_replace,
    remove_control_chars,
    remove_phrases,
    replace_text,
    row_sum,
    strip_whitespace,
)


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_regex_replace_recodes_inside_longer_values(spark):
    df = one_col(spark, ["Bug", "Bugle", "bug", None])
    assert values(df, regex_replace("v", "Bug", "Stone")) == ["Stone", "Stonele", "bug", None]
    assert values(df, replace_text("v", "Bug", "Stone")) == ["Stone", "Stonele", "bug", None]


def test_remove_phrases_in_order(spark):
    df = one_col(spark, ["£12.34In stockAdd to basket", "Add to basketAdd to basket x"])
    got = values(df, remove_phrases("v", ["Add to basket", "In stock"]))
    assert got == ["£12.34", " x"]


def test_remove_control_chars_adds_no_space(spark):
    df = one_col(spark, ["\n\t£1\r.00\n"])
    assert values(df, remove_control_chars("v")) == ["£1.00"]


def test_strip_whitespace_removes_tabs_and_newlines(spark):
    df = one_col(spark, ["\t\n a b \n", "   ", None])
    assert values(df, strip_whitespace("v")) == ["a b", "", None]


def test_first_token_is_literal(spark):
    df = one_col(spark, ["1999.10", "1999", None, ".5", "2025-03-04 10:00:00"])
    assert values(df, first_token("v", ".")) == ["1999", "1999", None, "", "2025-03-04 10:00:00"]
    assert values(df, first_token("v", "-"))[4] == "2025"


def test_parse_price(spark):
    df = one_col(spark, ["£12.34", "£1,299.00", "free", "12", "£", None, "12.34 Out of stock"])
    got = values(df, parse_price("v"))
    assert got == [Decimal("12.34"), None, None, Decimal("12.00"), None, None, None]


def test_row_sum_null_makes_null(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5, None), (1, 2, 3, 4, 5, 6)], "a int, b int, c int, d int, e int, f int")
    assert values(df, row_sum("a", "b", "c", "d", "e", "f")) == [None, 21]


def test_month_first_dates(spark):
    df = one_col(spark, ["07-03-2015", "7/3/2015", "13-45-2025", "", "N/A", None, "07-03-20155", "7-03-2015"])
    got = values(df, parse_date("v", MONTH_FIRST))
    assert got == [datetime.date(2015, 7, 3), None, None, None, None, None, None, None]


def test_day_first_dates(spark):
    df = one_col(spark, ["3/7/2015", "03/07/2015", "31/2/2015", "2015-02-03", "", None])
    got = values(df, parse_date_lenient("v"))
    assert got == [datetime.date(2015, 7, 3), datetime.date(2015, 7, 3), None, None, None, None]


def test_strict_date_fails_on_bad_text_and_passes_null(spark):
    ok = one_col(spark, ["3/7/2015", None])
    assert values(ok, parse_date_strict("v", DAY_FIRST)) == [datetime.date(2015, 7, 3), None]
    bad = one_col(spark, ["3/7/2015", "31/2/2015"])
    with pytest.raises(PySparkException):
        bad.select(parse_date_strict("v", DAY_FIRST)).collect()


def test_iso_date_keeps_written_date(spark):
    df = one_col(spark, ["2021-03-01T23:30:00-05:00", "2025-02-18T22:24:49Z", "0", None, "2025-02-18"])
    got = values(df, iso_date("v"))
    assert got == [datetime.date(2021, 3, 1), datetime.date(2025, 2, 18), None, None, datetime.date(2025, 2, 18)]


# Posted price texts, made up for the test, covering each refusal reason.
POSTED = ["12", " 42 ", "+7", "-3", "007", "\t8\n", "12.5", "abc", "", "1e3", "1,299", "0x1F",
          "٣", "2147483648", "-2147483648", "2147483647", None, "\x0b5"]


def test_integer_rule(spark):
    df = one_col(spark, POSTED)
    got = values(df, parse_integer("v"))
    assert got == [12, 42, 7, -3, 7, 8, None, None, None, None, None, None, None, None,
                   -2147483648, 2147483647, None, None]
    errors = values(df, integer_error("v"))
    accepted = [e is None for e in errors]
    assert accepted == [True] * 6 + [False] * 8 + [True, True, True, False]


def _python_integer(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n\r+-0123456789a.,٣", max_size=12)), min_size=1, max_size=40))
def test_integer_rule_matches_python(spark, texts):
    df = one_col(spark, texts)
    assert values(df, parse_integer("v")) == [_python_integer(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=15)), min_size=1, max_size=30), st.sampled_from([".", "-", "T"]))
def test_first_token_matches_python(spark, texts, delim):
    df = one_col(spark, texts)
    want = [None if t is None else t.split(delim)[0] for t in texts]
    assert values(df, first_token("v", delim)) == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab \n\tIn stockAd", max_size=20), min_size=1, max_size=20))
def test_remove_phrases_matches_python(spark, texts):
    df = one_col(spark, texts)
    want = [t.replace("Add to basket", "").replace("In stock", "") for t in texts]
    assert values(df, remove_phrases("v", ["Add to basket", "In stock"])) == want


WHITE = " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=WHITE + "ab£1.", max_size=12), min_size=1, max_size=25))
def test_strip_whitespace_matches_python(spark, texts):
    df = one_col(spark, texts)
    assert values(df, strip_whitespace("v")) == [t.strip() for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="\n\t\r ab", max_size=12), min_size=1, max_size=25))
def test_remove_control_chars_matches_python(spark, texts):
    df = one_col(spark, texts)
    want = [t.replace("\n", "").replace("\t", "").replace("\r", "") for t in texts]
    assert values(df, remove_control_chars("v")) == want


def _python_day_first(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    try:
        return datetime.datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(0, 13), st.integers(1, 9999), st.booleans()),
        min_size=1,
        max_size=25,
    )
)
def test_day_first_dates_match_strptime(spark, parts):
    texts = [f"{d:02d}/{m:02d}/{y:04d}" if pad else f"{d}/{m}/{y:04d}" for d, m, y, pad in parts]
    df = one_col(spark, texts)
    want = [_python_day_first(t) for t in texts]
    assert values(df, parse_date_lenient("v")) == want
    if all(w is not None for w in want):
        assert values(df, parse_date_strict("v", DAY_FIRST)) == want


def test_functions_stay_in_the_jvm(spark):
    df = one_col(spark, ["£1.00"]).select(parse_price("v"), strip_whitespace("v"), iso_date("v"))
    plan = physical_plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

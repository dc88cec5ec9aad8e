"""Scalar helpers against plain-Python statements of the same rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import ( money, norm_key, parse_date,
                                  plain_amount, token_amount)

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_money(s):
    if s is None:
        return None
    for mark in [",", "₹", "Rs.", "Rs", "INR"]:
        s = s.replace(mark, "")
    s = s.replace("(", "-").replace(")", "").strip()
    if not NUMBER.fullmatch(s):
        return Decimal(0)
    try:
        return Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)


def py_date(s):
    if s is None:
        return None
    t = s.strip()
    for shape, fmt in [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                       (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"),
                       (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"), (r"\d{2}\.\d{2}\.\d{4}", "%d.%m.%Y"),
                       (r"\d{2}-[A-Za-z]{3}-\d{4}", "%d-%b-%Y")]:
        if re.fullmatch(shape, t, re.ASCII):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                continue
    return None


MONEY_CASES = ["1,18,000.50", "Rs. 1,200", "INR 75", "(500)", "-₹500", "12 units", ".5", "1e3", "N/A", "",
               "  42\t", "₹1,18,000.50", "INR 118000.5", "118,000.50", "-500.00", "(500.00)", None, "5.", "+7"]


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_money_cases(spark):
    assert _eval(spark, MONEY_CASES, money) == [py_money(v) for v in MONEY_CASES]


def test_amount_readings_of_fixture_table(spark):
    # The three readings of the amount-parsing table.
    vals = ["1,18,000.50", "Rs. 1,200", "INR 75", "(500)", "-₹500", "12 units", ".5", "1e3", "N/A"]
    plain = [float(x) for x in _eval(spark, vals, plain_amount)]
    token = [float(x) for x in _eval(spark, vals, token_amount)]
    acct = [float(x) for x in _eval(spark, vals, money)]
    assert plain == [0, 0, 0, 0, 0, 0, 0.5, 1000, 0]
    assert token == [118000.5, 1200, 75, 500, 500, 12, 5, 1, 0]
    assert acct == [118000.5, 1200, 75, -500, -500, 0, 0.5, 1000, 0]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet="0123456789.,-()₹RsINR eE+\t", max_size=14),
    st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False).map(str)), min_size=1, max_size=20))
def test_money_matches_python(spark, values):
    assert _eval(spark, values, money) == [py_money(v) for v in values]


DATE_CASES = ["2024-07-01", "2024-07-01 00:00:00", "03/04/2024", "13/04/2024", "01-02-2024", "01.02.2024",
              "01-apr-2024", "01-APR-2024", "31/02/2024", "45186", "N/A", "", "TBD", " 2024-07-01 ", "2024-7-1",
              "29-Feb-2023", "29-Feb-2024", None, "-"]


def test_dates_match_python(spark):
    assert _eval(spark, DATE_CASES, parse_date) == [py_date(v) for v in DATE_CASES]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)).flatmap(
    lambda d: st.sampled_from([d.strftime(f) for f in ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d-%m-%Y", "%d.%m.%Y",
                                                       "%d-%b-%Y", "%d-%b-%Y".upper(), "%Y-%m-%d 00:00:00"]])),
    min_size=1, max_size=15))
def test_date_layouts_property(spark, values):
    assert _eval(spark, values, parse_date) == [py_date(v) for v in values]


def test_norm_key_strips_tabs(spark):
    assert _eval(spark, [" 194j ", "194C\t", "194 C", None], norm_key) == ["194J", "194C", "194 C", None]

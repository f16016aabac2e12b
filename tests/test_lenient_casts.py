"""Lenient casts against a plain-Python reading of the same rules, on random texts."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streakwise.functions import lenient_date, lenient_units, pad_customer_text

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def units_by_rule(text):
    t = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if INT_MIN <= v <= INT_MAX else None


def date_by_rule(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})([ T].*)?", text.strip(" \t\n\r\f\v"), re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


unit_texts = st.one_of(
    st.text(alphabet="0123456789+-. ae\t", max_size=8),
    st.integers(-(10**12), 10**12).map(str),
    st.tuples(st.integers(-999, 999), st.integers(0, 99)).map(lambda t: f"{t[0]}.{t[1]}"),
)
date_texts = st.one_of(
    st.text(alphabet="0123456789-/ T:", max_size=20),
    st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y-%m-%d")),
    st.tuples(st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " 10:00", "T1", "x", " \t"]))
    .map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}{t[3]}"),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(unit_texts, min_size=20, max_size=60), st.lists(date_texts, min_size=20, max_size=60))
def test_casts_follow_their_rules(spark, units, dates):
    u = spark.createDataFrame([(x,) for x in units], "t string").select("t", lenient_units("t").alias("v"))
    assert {(r.t, r.v) for r in u.collect()} == {(x, units_by_rule(x)) for x in units}
    d = spark.createDataFrame([(x,) for x in dates], "t string").select("t", lenient_date("t").alias("v"))
    assert {(r.t, r.v) for r in d.collect()} == {(x, date_by_rule(x)) for x in dates}


def test_padding_counts_code_points(spark):
    # Made-up customer texts: full-width digits, a trailing space and a long id.
    texts = ["３０６７", "3067", "0003067 ", "12345678", "é1"]
    got = {r.t: r.p for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", pad_customer_text("t").alias("p")).collect()}
    assert got == {"３０６７": "000３０６７", "3067": "0003067", "0003067 ": "0003067", "12345678": "1234567", "é1": "00000é1"}

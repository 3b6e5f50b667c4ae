"""The text parsers agree with plain-Python models on generated text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from dockyard.functions.cleansing import brazilian_number, day_first_date

NUMBER_TEXT = st.text(alphabet="0123456789.,- \r\na", max_size=9)
DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2090, 12, 31)).map(
        lambda d: f"{d.day}/{d.month}/{d.year}"),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2090, 12, 31)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.text(alphabet="0123456789/ NUL", max_size=11),
    st.sampled_from(["31/02/2026", "  /  /    ", "null", "", "29/02/2024", "29/02/2023"]),
)


def number_model(text):
    if text is None:
        return Decimal(0)
    stripped = text.strip(" \t\r\n\x0b\x0c")
    if stripped == "":
        return Decimal(0)
    cleaned = stripped.replace("\r", "").replace("\n", "").replace(".", "").replace(",", ".")
    if cleaned.strip() != cleaned or not cleaned:
        return None
    try:
        value = Decimal(cleaned)
    except InvalidOperation:
        return None
    if not value.is_finite() or abs(value) >= Decimal(10) ** 14:
        return None
    return value.quantize(Decimal("0.0001"))


def date_model(text):
    if text is None:
        return None
    stripped = text.strip(" \t\r\n\x0b\x0c")
    if stripped == "" or text == "  /  /    " or stripped.upper() == "NULL":
        return None
    parts = stripped.split("/")
    if len(parts) != 3 or not all(p.isdigit() for p in parts):
        return None
    day, month, year = parts
    if not (1 <= len(day) <= 2 and 1 <= len(month) <= 2 and len(year) == 4):
        return None
    try:
        return dt.date(int(year), int(month), int(day))
    except ValueError:
        return None


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), NUMBER_TEXT), min_size=1, max_size=60))
def test_brazilian_numbers_match_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    value, ok = brazilian_number("t")
    got = {r["i"]: (r["v"], r["ok"]) for r in df.select("i", value.alias("v"), ok.alias("ok")).collect()}
    for i, text in enumerate(texts):
        expected = number_model(text)
        assert got[i] == (expected, expected is not None), (text, got[i], expected)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), DATE_TEXT), min_size=1, max_size=60))
def test_day_first_dates_match_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", day_first_date("t").alias("d")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == date_model(text), (text, got[i])

"""Column functions against plain-Python models on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldsales.functions import columns as C

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=14)
PASSWORDS = st.lists(st.one_of(TEXT, st.from_regex(r"[A-Za-z0-9!@#_\- ]{0,12}", fullmatch=True)),
                     min_size=1, max_size=60)
CODES = st.lists(st.one_of(st.from_regex(r"[Cc]-?[0-9]{1,5}[ \n]?", fullmatch=True), TEXT),
                 min_size=1, max_size=60)


def password_reason(pw):
    if len(pw) < 8:
        return "too_short"
    if not re.search("[A-Z]", pw):
        return "no_upper"
    if not re.search("[0-9]", pw):
        return "no_digit"
    if not any(ch in C.PASSWORD_SYMBOLS for ch in pw):
        return "no_symbol"
    return None


def code_number(code):
    return int(code[1:]) if re.fullmatch(r"C[0-9]+", code) else None


@settings(max_examples=8, deadline=None)
@given(PASSWORDS)
def test_password_policy_matches_model(spark, pws):
    df = spark.createDataFrame([(p,) for p in pws], "pw string")
    got = [r.r for r in df.select(C.password_policy_reason("pw").alias("r")).collect()]
    assert got == [password_reason(p) for p in pws]


@settings(max_examples=8, deadline=None)
@given(CODES)
def test_client_code_numbers_match_model(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [None if r.n is None else int(r.n) for r in df.select(C.code_number("c").alias("n")).collect()]
    assert got == [code_number(c) for c in codes]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(2023, 12, 30), max_value=dt.datetime(2024, 1, 3)),
                min_size=1, max_size=50))
def test_day_range_is_inclusive_by_calendar_day(spark, times):
    start, end = dt.date(2023, 12, 31), dt.date(2024, 1, 1)
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = [r.x for r in df.select(C.on_days("t", start, end).alias("x")).collect()]
    assert got == [start <= t.date() <= end for t in times]


def test_trailing_line_break_is_not_well_formed(spark):
    df = spark.createDataFrame([("C12\n",), ("C12",), ("2022-05-01 10:00:00\n",)], "c string")
    out = df.select(C.code_number("c").alias("n"), C.parse_legacy_time("c").alias("t")).collect()
    assert [r.n for r in out][:2] == [None, 12] and out[2].t is None

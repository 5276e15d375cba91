"""Column expressions against Python's standard library and fixed vectors."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tildeflow.functions.dates import parse_listing_date
from tildeflow.functions.identity import PRODUCT_NAMESPACE, product_uuid
from tildeflow.functions.lines import split_fields
from tildeflow.functions.paths import is_safe_member_path, unsafe_reason
from tildeflow.functions.text import clean_field, pad_key, status_hint, strip_line, y_flag, yes_flag

from tildeflow.operators.reports import case_fold


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_uuid_vectors(spark):
    got = one(spark, product_uuid, ["000001001RX", "000002001OTC", "000003001RX", "000004001DISCN", None])
    assert got == [
        "f34c70cb-6ae1-5251-90d8-1172e12cf3b8",
        "39b60728-286d-51dc-bbc9-0944403419ec",
        "2dc73636-99af-5d0e-814e-db301c7a13d7",
        "981af378-aa62-5a89-ad0f-9076a1700d8a",
        None,
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=20))
def test_uuid_matches_python(spark, names):
    got = one(spark, product_uuid, names)
    assert got == [str(uuid.uuid5(PRODUCT_NAMESPACE, n)) for n in names]


def test_dates(spark):
    good = ["Jan 1, 2020", "Jan 01, 2020", "JAN 1, 2020", "jan 1, 2020", "Jan  1,  2020", "Jan\t1, 2020", " Jan 1, 2020 "]
    bad = [
        None, "", "2020-01-01", "Listed before Jan 1, 1982", "January 1, 2020", "Sept 1, 2020", "Feb 30, 2020",
        "Jan 1,2020", "Jan 1, 20", "Jan 001, 2020", "Jan 1, 0000", "Jan 1, 12020", "Jan 1, 2020 x", "N/A",
    ]
    got = one(spark, parse_listing_date, good + bad)
    assert got == [dt.date(2020, 1, 1)] * len(good) + [None] * len(bad)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=1, max_size=20))
def test_dates_round_trip(spark, dates):
    texts = [f"{d.strftime('%b')} {d.day}, {d.year:04d}" for d in dates]
    assert one(spark, parse_listing_date, texts) == dates


def test_clean_and_pad(spark):
    values = [None, "", "   ", " 123 ", "\t1\u3000", "1234567", "21234"]
    assert one(spark, clean_field, values) == [None, None, "", "123", "1", "1234567", "21234"]
    assert one(spark, lambda c: pad_key(clean_field(c), 6), values) == [
        None, None, "000000", "000123", "000001", "1234567", "021234"
    ]
    assert one(spark, lambda c: pad_key(c, 3), ["1", "12", "1234"]) == ["001", "012", "1234"]


def test_flags(spark):
    values = [None, "YES", "yes", "Yes", "Y", "N", "y", "no"]
    assert one(spark, yes_flag, values) == [False, True, True, True, False, False, False, False]
    assert one(spark, y_flag, values) == [False, False, False, False, True, False, True, False]


def test_status_hint(spark):
    names = ["otc.txt", "OTC.TXT", "disc.txt", "rx.txt", "products.txt", "data/Disc.txt"]
    assert one(spark, status_hint, names) == ["OTC", "OTC", "DISCN", "RX", "RX", "DISCN"]


def test_strip_line_matches_python(spark):
    lines = ["  a  ", "\x1c x \x1f", "\ufeffhead ", "\u3000", "", "\t\r\n"]
    assert one(spark, strip_line, lines) == [line.strip() for line in lines]


def test_safe_paths(spark):
    paths = ["good.txt", "data/products.txt", "../evil.txt", "/tmp/abs.txt", "\\win.txt", "C:/x.txt",
             "a/../b.txt", "a/../../b.txt", "./a.txt", "a//b.txt", "..", "a/./../.."]
    got = one(spark, is_safe_member_path, paths)
    assert got == [True, True, False, False, False, False, True, False, True, True, False, False]


def test_split_fields(spark):
    lines = ["a~~b", "", "   ", '"x~y"~z~', '"a ""q"" b"~c', 'ab"c~d', "a~b~"]
    got = one(spark, split_fields, lines)
    assert got == [
        ["a", "", "b"], [""], ["   "], ["x~y", "z", ""], ['a "q" b', "c"], ['ab"c', "d"], ["a", "b", ""],
    ]


def test_unsafe_reasons(spark):
    paths = ["ok.txt", "/abs", "\\win", "C:/x", "a/../../b", "../x", "a/.."]
    assert one(spark, unsafe_reason, paths) == [None, "absolute", "absolute", "drive", "escapes_root", "escapes_root", None]


def plain_fields(line):
    """Fields of a line by a character loop; a field that opens with a quote runs to its closing quote."""
    fields, at = [], 0
    while at <= len(line):
        end = None
        if line[at : at + 1] == '"':
            end = at + 1
            while (end := line.find('"', end)) >= 0 and line[end + 1 : end + 2] == '"':
                end += 2
        if end is None or end < 0 or line[end + 1 : end + 2] not in ("", "~"):
            end = line.find("~", at)
            end = len(line) if end < 0 else end
            fields.append(line[at:end])
            at = end + 1
        else:
            fields.append(line[at + 1 : end].replace('""', '"'))
            at = end + 2
    return fields


def test_fields_with_quotes(spark):
    long, doubled = "x" * 100_000, '""' * 20_000
    lines = ['~"a"~b', '~x~"y"~z', 'TRATINRO "XR"~~b', f'~"{long}"~b', f'"{doubled}"~c', '"a~b"~"c""d"~', '~~"~"', ""]
    assert one(spark, split_fields, lines) == [plain_fields(line) for line in lines]


def test_date_before_a_line_break(spark):
    assert one(spark, parse_listing_date, ["Jan 1, 2020\n", " Jan 1, 2020\r\n"]) == [dt.date(2020, 1, 1)] * 2


def test_case_folding_matches_python(spark):
    texts = ["Straße", "ΣΊΣΥΦΟΣ", "ﬁn", "ŉ", "PLAIN text", "ẞ"]
    assert one(spark, case_fold, texts) == [text.casefold() for text in texts]

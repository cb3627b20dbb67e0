"""Column functions on hand-worked values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forumlens.functions import (
    day_first_date,
    day_first_literal,
    extract_links,
    iso_date,
    lenient_host,
    lenient_id,
    link_domain,
    mentioned_terms,
)

# The language vocabulary, in its table's order.
VOCABULARY = ["Java", "Python", "C++", "C#", "Go", "Ruby", "Javascript", "PHP", "HTML", "CSS", "SQL"]


def _apply(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_mentioned_terms(spark):
    got = _apply(
        spark,
        ["Javascript", "JavaScript and python", "MySQL at Google, SQL again", "C# or C++", None, "<p>nothing</p>"],
        lambda c: mentioned_terms(c, VOCABULARY),
    )
    assert got == [
        ["Java", "Javascript"],
        ["Java"],
        ["Go", "SQL"],
        ["C++", "C#"],
        [],
        [],
    ]


def test_extract_links_strict(spark):
    got = _apply(
        spark,
        [
            '<a href="/x"><a href="/x">',
            '<a href="http://a.org/my-page">',
            '<a href="http://a.org/?q=1">',
            "<a href='http://a.org/'>",
            '<a href="">',
            None,
            '<a href="http://a.org/x-y"> and <a href="http://b.org/">',
        ],
        lambda c: extract_links(c, strict=True),
    )
    assert got == [["/x", "/x"], [], [], [], [""], [], ["http://b.org/"]]


def test_extract_links_lenient(spark):
    got = _apply(spark, ['<a href="http://a.org/my-page?q=1#f">', "<a href='x'>"], lambda c: extract_links(c, strict=False))
    assert got == [["http://a.org/my-page?q=1#f"], []]


def test_link_domain(spark):
    got = _apply(
        spark,
        ["https://WWW.A.org/x", "http://a.org", "http://localhost:8080/", "/go/http://b.org/", "httpsss://c.org/"],
        link_domain,
    )
    assert got == ["WWW.A.org", "", "", "b.org", "c.org"]


def test_lenient_host(spark):
    got = _apply(
        spark,
        ["HTTPS://User@WWW.A.org:8080/x", "http://a.org", "ftp://a.org/", "/relative", "http://b.org?q", "http:///x"],
        lenient_host,
    )
    assert got == ["www.a.org", "a.org", "", "", "b.org", ""]


def test_iso_date(spark):
    got = _apply(
        spark,
        [
            "2008-08-01T23:59:59-08:00",
            "2008-08-01",
            "NA",
            "2008-02-30T00:00:00Z",
            "2008-13-01T00:00:00Z",
            "2008-08-01 10:00:00",
            "",
            None,
            "x-2008-08-01T00:00:00Z",
            "2012-03-04T05:06:07.123Z",
        ],
        iso_date,
    )
    assert got == [
        dt.date(2008, 8, 1),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        dt.date(2012, 3, 4),
    ]


def test_lenient_id(spark):
    got = _apply(
        spark,
        ["NA", "12.0", "3000000000", " 42 ", "-1", "+7", "user12", "", None, "99999999999999999999"],
        lenient_id,
    )
    assert got == [None, None, 3000000000, 42, -1, 7, None, None, None, None]


def test_day_first_date(spark):
    got = _apply(
        spark,
        ["01-02-2008", "2008-02-01", "31-02-2008", " 01-01-2013 ", "2010/01/01", None, "1-2-2008"],
        day_first_date,
    )
    assert got == [dt.date(2008, 2, 1), dt.date(2008, 2, 1), None, None, None, None, None]


def test_day_first_literal():
    assert day_first_literal("01-01-2008") == dt.date(2008, 1, 1)
    assert day_first_literal("2009-01-01") == dt.date(2009, 1, 1)
    for bad in ["31-02-2008", "2008/01/01", " 01-01-2008", None]:
        with pytest.raises(ValueError):
            day_first_literal(bad)


def test_period_bounds(spark):
    from forumlens.operators.scores import period_bounds
    from forumlens.schemas import REPORT_PERIODS

    periods = spark.createDataFrame(
        [
            (1, "default", "01-01-2008", "01-01-2009"),
            (2, "padded", " 01-01-2013 ", "31-12-2013"),
            (3, "impossible", "31-02-2010", "31-12-2010"),
            (4, "slashes", "2010/01/01", "2010/12/31"),
            (5, "mixed", "01-06-2010", "2011-05-31"),
            (6, "reversed", "31-12-2012", "01-01-2012"),
            (7, "open end", "01-01-2015", None),
        ],
        REPORT_PERIODS,
    )
    got = {r.period_id: (r.start_date, r.end_date, r.valid) for r in period_bounds(periods).collect()}
    assert got == {
        1: (dt.date(2008, 1, 1), dt.date(2009, 1, 1), True),
        2: (None, dt.date(2013, 12, 31), False),
        3: (None, dt.date(2010, 12, 31), False),
        4: (None, None, False),
        5: (dt.date(2010, 6, 1), dt.date(2011, 5, 31), True),
        6: (dt.date(2012, 12, 31), dt.date(2012, 1, 1), False),
        7: (dt.date(2015, 1, 1), None, False),
    }

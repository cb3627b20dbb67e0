"""Column functions against plain-Python statements of the same rules, on
generated text, plus a count law of the active-user list."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumlens.functions import day_first_date, iso_date, lenient_id
from forumlens.plans import cohorts

INTEGER_TEXT = re.compile(r"\s*[+-]?[0-9]+\s*")


def expected_id(text):
    if text is None or not INTEGER_TEXT.fullmatch(text):
        return None
    value = int(text.strip())
    return value if -(2**63) <= value < 2**63 else None


def expected_iso_date(text):
    if text is None:
        return None
    found = re.search(r"([0-9-]+)T", text)
    if not found or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", found.group(1)):
        return None
    try:
        return dt.date.fromisoformat(found.group(1))
    except ValueError:
        return None


def expected_day_first(text):
    if text is None:
        return None
    for shape, fmt in ((r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"), (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=22)
owner_text = st.one_of(
    st.none(),
    digits,
    st.builds(lambda s, d, p: f"{p}{s}{d}{p}", st.sampled_from(["", "+", "-"]), digits, st.sampled_from(["", " ", "\t"])),
    st.builds(lambda d: f"{d}.0", digits),
    st.builds(lambda d: f"user{d}", digits),
    st.sampled_from(["NA", "", " ", "-", "1e3", "0x10"]),
)
date_text = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, rest: f"{y:04d}-{m:02d}-{d:02d}{rest}",
        st.integers(1000, 9999),
        st.integers(0, 14),
        st.integers(0, 32),
        st.sampled_from(["T00:00:00Z", "T23:59:59-08:00", "T01:02:03.123Z", " 10:00:00", "", "T"]),
    ),
    st.text(alphabet="0123456789-T: NAZ", max_size=24),
)
bound_text = st.one_of(
    st.none(),
    st.builds(lambda d, m, y: f"{d:02d}-{m:02d}-{y:04d}", st.integers(0, 32), st.integers(0, 13), st.integers(1900, 2100)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789-/ ", max_size=12),
)

CHECK = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


@CHECK
@given(st.lists(owner_text, min_size=50, max_size=200))
def test_lenient_id_matches_rule(spark, values):
    assert _run(spark, values, lenient_id) == [expected_id(v) for v in values]


@CHECK
@given(st.lists(date_text, min_size=50, max_size=200))
def test_iso_date_matches_rule(spark, values):
    assert _run(spark, values, iso_date) == [expected_iso_date(v) for v in values]


@CHECK
@given(st.lists(bound_text, min_size=50, max_size=200))
def test_day_first_date_matches_rule(spark, values):
    assert _run(spark, values, day_first_date) == [expected_day_first(v) for v in values]


def test_active_users_count_both_lists(spark, small):
    prolific = cohorts.prolific_answerers(spark, small).where(F.col("user_id").isNotNull()).count()
    askers = cohorts.same_day_askers(spark, small).where(F.col("user_id").isNotNull()).count()
    assert cohorts.active_users(spark, small).count() == prolific + askers


# The language vocabulary, in its table's order.
VOCABULARY = ["Java", "Python", "C++", "C#", "Go", "Ruby", "Javascript", "PHP", "HTML", "CSS", "SQL"]

url_text = st.one_of(
    st.builds(
        lambda scheme, host, port, path: f"{scheme}{host}{port}{path}",
        st.sampled_from(["http://", "https://", "HTTP://", "httpss://", "ftp://", "", "/go/http://"]),
        st.sampled_from(["a.example", "WWW.B.test", "c-d.example", "user@e.example", "f.example", ""]),
        st.sampled_from(["", ":8080"]),
        st.sampled_from(["", "/", "/x/y", "/p?q=1", "/#frag", "/a_b.c"]),
    ),
    st.text(alphabet="abc/:.?#-_ ", max_size=12),
)
html_text = st.one_of(
    st.none(),
    st.lists(
        st.one_of(
            st.builds(lambda u: f'<a href="{u}">x</a>', url_text),
            st.builds(lambda u: f"<a href='{u}'>x</a>", url_text),
            st.sampled_from(VOCABULARY + ["JavaScript", "MySQL", "Google", "python", "<p>", "</p>", "\n", " "]),
        ),
        max_size=8,
    ).map("".join),
)


@CHECK
@given(st.lists(html_text, min_size=50, max_size=150))
def test_links_match_regular_expressions(spark, values):
    from forumlens.functions import extract_links

    strict = [re.findall(r'href="([0-9a-zA-Z_.:/]*)"', v or "") for v in values]
    lenient = [re.findall(r'href="([^"]*)"', v or "") for v in values]
    assert _run(spark, values, lambda c: extract_links(c, strict=True)) == strict
    assert _run(spark, values, lambda c: extract_links(c, strict=False)) == lenient


@CHECK
@given(st.lists(url_text, min_size=50, max_size=150))
def test_domains_match_regular_expressions(spark, values):
    from forumlens.functions import lenient_host, link_domain

    def strict(u):
        found = re.search(r"https*://([a-zA-Z0-9.]+)/", u)
        return found.group(1) if found else ""

    def lenient(u):
        found = re.match(r"(?i:https?)://(?:[^/?#]*@)?([^/:?#]*)", u)
        return found.group(1).lower() if found else ""

    assert _run(spark, values, link_domain) == [strict(u) for u in values]
    assert _run(spark, values, lenient_host) == [lenient(u) for u in values]


@CHECK
@given(st.lists(html_text, min_size=50, max_size=150))
def test_terms_match_substring_rule(spark, values):
    from forumlens.functions import mentioned_terms

    want = [[t for t in VOCABULARY if v is not None and t in v] for v in values]
    assert _run(spark, values, lambda c: mentioned_terms(c, VOCABULARY)) == want

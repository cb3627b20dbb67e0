"""Sessions, active users of ranges and waiting times, on hand-worked posts and against exact counts."""

import datetime as dt

import duckdb
import pytest

from forumlens.operators.activity import answer_waiting_curve, user_sessions
from forumlens.plans import activity
from forumlens.schemas import ANSWERS, QUESTIONS


def test_sessions_by_exact_time(spark):
    columns = "OwnerUserId string, CreationDate string"
    asked = [
        ("7", "2010-01-01T10:00:00Z"),
        (" 7", "2010-01-01T02:29:59.999-08:00"),  # 29 min 59.999 s later
        ("7", "2010-01-01T23:50:00Z"),
        ("7", "2010-01-01T23:50:00Z"),
        ("7", "2010-01-01 23:50:00Z"),
        ("7", "2010-02-30T10:00:00Z"),
        ("7", "2010-01-01T23:50:00"),
        ("7", None),
        ("NA", "2010-01-01T10:00:00Z"),
    ]
    answered = [
        ("7", "2010-01-01T10:59:59.999Z"),  # exactly 30 minutes later
        ("7", "2010-01-02T00:10:00+00:00"),  # within the gap, on the next day
        ("8", "2010-01-01T10:00:00.123456Z"),
    ]
    sessions = user_sessions(spark.createDataFrame(asked, columns), spark.createDataFrame(answered, columns))
    start = dt.datetime(2010, 1, 1, 10)
    late = start + dt.timedelta(minutes=59, seconds=59, milliseconds=999)
    eight = start + dt.timedelta(microseconds=123456)
    assert sorted(map(tuple, sessions.collect())) == [
        (7, start, start + dt.timedelta(minutes=29, seconds=59, milliseconds=999), 2, 0),
        (7, late, late, 0, 1),
        (7, dt.datetime(2010, 1, 1, 23, 50), dt.datetime(2010, 1, 2, 0, 10), 2, 1),
        (8, eight, eight, 0, 1),
    ]


def test_estimates_of_periods_are_close(spark, data_root):
    folder = str(data_root / "sf0.1")
    con = duckdb.connect()
    for table in ["raw_questions", "raw_answers", "report_periods"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    exact = dict(con.execute(activity.DISTINCT_USERS_OF_PERIODS_SQL).fetchall())
    found = dict(map(tuple, activity.active_users_any_range(spark, folder).collect()))
    assert found.keys() == exact.keys()
    off = [abs(found[period] - users) / max(users, 20) for period, users in exact.items()]
    assert max(off) <= 0.1
    assert sum(x <= 0.05 for x in off) >= 0.95 * len(off)


def test_waiting_questions_count_until_the_last_day(spark):
    day = dt.date(2010, 1, 1)
    questions = [(i, 1, day, None, 0, None, None) for i in [1, 1, 2, 3, 4, 5]] + [(6, 1, None, None, 0, None, None)]
    answers = [
        (11, 1, 2, day - dt.timedelta(1), 0, None),  # before its question: after 0 days
        (12, 2, 2, day + dt.timedelta(2), 0, None),
        (13, 2, 2, day + dt.timedelta(9), 0, None),
        (14, 3, 2, None, 0, None),  # undated, so question 3 takes no part
        (15, 99, 2, day + dt.timedelta(3), 0, None),
    ]
    curve = answer_waiting_curve(spark.createDataFrame(questions, QUESTIONS), spark.createDataFrame(answers, ANSWERS))
    found = [(r.days, r.waiting_count, r.answered_count, r.waiting_share) for r in curve.orderBy("days").collect()]
    assert found == [(0, 4, 1, 0.75), (2, 3, 1, pytest.approx(0.5))]


def test_no_posts(spark):
    none = spark.createDataFrame([], QUESTIONS), spark.createDataFrame([], ANSWERS)
    assert answer_waiting_curve(*none).count() == 0

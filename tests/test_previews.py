"""The order of every preview, on rows that differ in one sort key at a time."""

import datetime as dt

from forumlens.operators import cohorts, text, threads

WELL_ANSWERED = (
    "question_id long, user_id long, creation_date date, closed_date date, score int, title string, body string, "
    "answer_count long"
)
EARLY, LATE = dt.date(2010, 1, 1), dt.date(2010, 1, 2)
# In the order of their ids, then score, closing date, creation date, user and title, NULL first.
TIED = [
    (1, 5, EARLY, EARLY, 3, "t", None, 7),
    (2, 5, EARLY, EARLY, None, "t", None, 7),
    (2, 5, EARLY, EARLY, 1, "t", None, 7),
    (2, 5, EARLY, None, 2, "t", None, 7),
    (2, 5, EARLY, EARLY, 2, "t", None, 7),
    (2, 5, None, LATE, 2, "t", None, 7),
    (2, 5, EARLY, LATE, 2, "t", None, 7),
    (2, None, LATE, LATE, 2, "t", None, 7),
    (2, 4, LATE, LATE, 2, "t", None, 7),
    (2, 5, LATE, LATE, 2, None, None, 7),
    (2, 5, LATE, LATE, 2, "a", None, 7),
    (2, 5, LATE, LATE, 2, "b", None, 7),
]
FEWER, MORE = (9, 5, EARLY, EARLY, 3, "t", None, 6), (8, 5, EARLY, EARLY, 3, "t", None, 8)


def shown(preview):
    """The rows of a preview by position, which must run from 1."""
    rows = sorted(map(tuple, preview.collect()))
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


def without_body(rows):
    return [(*row[:6], row[7]) for row in rows]


def test_least_and_most_answered_questions(spark):
    frame = spark.createDataFrame([MORE, *reversed(TIED), FEWER], WELL_ANSWERED)
    assert shown(threads.least_answered_questions(frame)) == without_body([FEWER, *TIED, MORE])
    assert shown(threads.most_answered_questions(frame)) == without_body([MORE, *TIED, FEWER])
    assert shown(threads.least_answered_questions(frame, 2)) == without_body([FEWER, TIED[0]])
    assert shown(threads.most_answered_questions(frame, 2)) == without_body([MORE, TIED[0]])


def test_answerers_by_count_and_by_score(spark):
    # Users with equal counts, with equal scores, and without an id.
    rows = [(None, 60, 10), (1, 60, 10), (2, 60, 10), (3, 60, 9), (4, 59, 11), (5, 61, 10)]
    frame = spark.createDataFrame(list(reversed(rows)), "user_id long, answer_count long, total_score long")
    by_count, by_score = (
        [row[0] for row in shown(preview(frame).select("position", "user_id"))]
        for preview in (cohorts.answerers_by_count, cohorts.answerers_by_score)
    )
    assert by_count == [4, 3, None, 1, 2, 5]
    assert by_score == [3, None, 1, 2, 5, 4]


def test_askers_by_same_day_answers(spark):
    rows = [(7, 6), (None, 8), (2, 8), (9, 8), (1, 10)]
    frame = spark.createDataFrame(list(reversed(rows)), "user_id long, same_day_count long")
    assert shown(cohorts.askers_by_same_day(frame)) == rows
    assert shown(cohorts.askers_by_same_day(frame, 3)) == rows[:3]


def test_top_domains_by_links_then_name(spark):
    links = ["b.test"] * 3 + ["B.test"] * 2 + ["a.test"] * 2 + [""] * 9 + ["c.test"]
    frame = spark.createDataFrame([(domain,) for domain in links], "domain string")
    assert shown(text.top_domains(frame)) == [("b.test", 3), ("B.test", 2), ("a.test", 2), ("c.test", 1)]
    assert shown(text.top_domains(frame, 2)) == [("b.test", 3), ("B.test", 2)]

"""A hand-worked forum of five questions and seven answers.

Thresholds are lowered (counts above 2, score above 10) so every rule is hit:
ties within a day, equal rows, an orphan answer, an ownerless answer, a user
just outside the date range and a user in both active lists.
"""

import datetime as dt

import pytest

from forumlens.operators import cohorts, scores, threads
from forumlens.schemas import ANSWERS, QUESTIONS

D = dt.date


@pytest.fixture(scope="module")
def forum(spark):
    questions = spark.createDataFrame(
        [
            (1, 10, D(2008, 1, 1), None, 5, "t1", "b1"),
            (2, 10, D(2009, 1, 1), None, -2, "t2", "b2"),
            (3, 20, D(2009, 1, 2), None, 7, "t3", "b3"),
            (4, None, D(2008, 6, 1), None, 9, "t4", "b4"),
            (5, 40, D(2007, 12, 31), None, 1, "t5", "b5"),
        ],
        QUESTIONS,
    )
    answers = spark.createDataFrame(
        [
            (101, 1, 20, D(2008, 1, 1), 3, "a"),
            (102, 1, 20, D(2008, 1, 1), 3, "a"),
            (103, 1, 30, D(2008, 1, 2), 11, "a"),
            (104, 2, 10, D(2009, 1, 1), 12, "a"),
            (105, 3, None, D(2009, 1, 2), 50, "a"),
            (106, 99, 20, D(2008, 3, 1), 100, "a"),
            (107, 3, 40, D(2009, 1, 2), 10, "a"),
        ],
        ANSWERS,
    )
    return questions, answers


def _by_user(rows, value):
    out = {}
    for r in rows:
        out.setdefault(r.user_id, []).append(r[value])
    return out


def test_running_scores(forum):
    q, a = forum
    rows = scores.running_user_scores(scores.score_ledger(q, a)).orderBy(
        "user_id", "creation_date", "post_type", "post_id", "total_score"
    ).collect()
    assert _by_user(rows, "total_score") == {10: [5, 17, 15], 20: [3, 6, 106, 113], 30: [11], 40: [1, 11]}


def test_daily_scores(forum):
    q, a = forum
    rows = scores.daily_user_scores(scores.score_ledger(q, a)).orderBy("user_id", "creation_date").collect()
    assert _by_user(rows, "total_score") == {10: [5, 15], 20: [6, 106, 113], 30: [11], 40: [1, 11]}


def test_range_scores(forum):
    q, a = forum
    ledger = scores.score_ledger(q, a)
    got = {(r.user_id, r.total_score) for r in scores.user_scores_in_range(ledger).collect()}
    assert got == {(10, 15), (20, 106), (30, 11)}
    got = {(r.user_id, r.total_score) for r in scores.question_scores_in_range(ledger).collect()}
    assert got == {(10, 3)}


def test_well_answered(forum):
    q, a = forum
    rows = threads.well_answered_questions(q, a, more_than=2).collect()
    assert [(r.question_id, r.answer_count) for r in rows] == [(1, 3)]


def test_prolific_answerers(forum):
    q, a = forum
    stats = cohorts.answerer_stats(q, a)
    got = {tuple(r) for r in cohorts.prolific_answerers(stats, answers_above=2, score_above=10).collect()}
    assert got == {(None, 1, 50), (10, 1, 12), (30, 1, 11)}


def test_same_day_askers_and_active_users(forum):
    q, a = forum
    askers = cohorts.same_day_askers(cohorts.same_day_counts(q, a), more_than=2)
    assert {tuple(r) for r in askers.collect()} == {(10, 3)}
    prolific = cohorts.prolific_answerers(cohorts.answerer_stats(q, a), 2, 10)
    active = sorted(r.user_id for r in cohorts.active_users(prolific, askers).collect())
    assert active == [10, 10, 30]
    distinct = sorted(r.user_id for r in cohorts.active_users(prolific, askers, distinct=True).collect())
    assert distinct == [10, 30]
    first = [tuple(r) for r in cohorts.active_users_first(cohorts.active_users(prolific, askers)).collect()]
    assert first == [(1, 10), (2, 10), (3, 30)]


def test_same_day_answerers(forum):
    q, a = forum
    got = {tuple(r) for r in cohorts.same_day_answerers(q, a, more_than=1).collect()}
    # user 20 answered question 1 twice on its day; 40 and the ownerless answer once each on question 3.
    assert got == {(20, 2)}


def test_orphans_and_activity(forum):
    from forumlens.operators.cleaning import orphan_answers

    q, a = forum
    assert [r.answer_id for r in orphan_answers(q, a).collect()] == [106]
    prolific = cohorts.prolific_answerers(cohorts.answerer_stats(q, a), 2, 10)
    askers = cohorts.same_day_askers(cohorts.same_day_counts(q, a), more_than=2)
    summary = {
        r.user_id: r
        for r in cohorts.user_activity_summary(q, a, cohorts.active_users(prolific, askers, distinct=True)).collect()
    }
    assert set(summary) == {10, 20, 30, 40}
    assert (summary[20].questions_asked, summary[20].answers_given, summary[20].answer_score) == (1, 3, 106)
    assert summary[10].active and summary[30].active and not summary[20].active
    assert summary[40].first_post_date == D(2007, 12, 31)


def test_best_answers(forum):
    q, a = forum
    got = {r.question_id: tuple(r)[1:] for r in threads.best_answers(q, a).collect()}
    # Question 1: 103 (11) beats two answers of 3; the orphan 106 never counts.
    assert got == {
        1: (103, 11, 3, 8, 3),
        2: (104, 12, None, None, 1),
        3: (105, 50, 10, 40, 2),
    }


def test_user_retention(forum):
    q, a = forum
    got = {(r.cohort_month, r.months_after, r.active_users) for r in cohorts.user_retention(q, a).collect()}
    assert got == {
        (D(2007, 12, 1), 0, 1),
        (D(2007, 12, 1), 13, 1),
        (D(2008, 1, 1), 0, 3),
        (D(2008, 1, 1), 2, 1),
        (D(2008, 1, 1), 12, 2),
    }


def test_first_answer_delay_and_monthly_activity(forum):
    q, a = forum
    delays = {r.question_id: r.delay_days for r in threads.first_answer_delay(q, a).collect()}
    assert delays == {1: 0, 2: 0, 3: 0}
    months = {(r.month, r.post_type): (r.posts, r.distinct_users) for r in cohorts.monthly_activity(q, a).collect()}
    assert months[(D(2008, 1, 1), "answer")] == (3, 2)
    assert months[(D(2009, 1, 1), "answer")] == (3, 2)
    assert months[(D(2008, 6, 1), "question")] == (1, 0)


def test_early_answers_and_closed_share(spark):
    # Made-up posts: question 1 gets an answer dated the day before it;
    # question 2 is closed; question 3 has no creation date.
    questions = spark.createDataFrame(
        [
            (1, 1, D(2010, 5, 2), None, 0, "t", "b"),
            (2, 1, D(2010, 5, 2), D(2010, 6, 1), 0, "t", "b"),
            (3, 1, None, D(2010, 6, 1), 0, "t", "b"),
        ],
        QUESTIONS,
    )
    answers = spark.createDataFrame(
        [(10, 1, 2, D(2010, 5, 1), 1, "a"), (11, 1, 2, D(2010, 5, 9), 1, "a"), (12, 2, 2, D(2010, 5, 4), 1, "a")],
        ANSWERS,
    )
    delays = {r.question_id: (r.first_answer_date, r.delay_days) for r in threads.first_answer_delay(questions, answers).collect()}
    assert delays == {1: (D(2010, 5, 1), -1), 2: (D(2010, 5, 4), 2)}
    shares = {r.year: (r.questions, r.closed, r.closed_share) for r in threads.closed_share_by_year(questions).collect()}
    assert shares == {2010: (2, 1, 0.5), None: (1, 1, 1.0)}

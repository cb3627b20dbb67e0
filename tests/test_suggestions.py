"""Suggested answerers, language experts and user segments."""

import math
from collections import defaultdict

from forumlens.operators.languages import language_answer_rates, language_experts
from forumlens.operators.learning import user_behavior_segments
from forumlens.operators.suggestions import suggest_answerers
from forumlens.schemas import ANSWERS, QUESTIONS


def question(number, asker=None, title=None, body=None):
    return number, asker, None, None, 0, title, body


def answer(number, question_id, user, score=0):
    return number, question_id, user, None, score, None


def test_suggestions_follow_the_topic(spark):
    topics = ["parsing dates", "drawing charts", "sending mail", "sorting lists"] + [f"topic {i}" for i in range(20)]
    questions = [question(10 * i + 1, 1, title) for i, title in enumerate(topics)] + [question(7, 102, "Drawing a chart")]
    questions += [question(20, None, "dates"), question(20, 103, "dates"), question(30, 1, None)]
    # Each topic has a user of its own, and one user answers a little everywhere.
    answers = [answer(i, 10 * i + 1, 100 + i) for i in range(len(topics)) for _ in range(5)]
    answers += [answer(900, 10 * i + 1, 99) for i in range(len(topics))] + [answer(901, 20, 555), answer(902, 777, 556)]
    frames = spark.createDataFrame(questions, QUESTIONS), spark.createDataFrame(answers, ANSWERS)
    rows = suggest_answerers(*frames, k=3, smoothing=1)
    listed = defaultdict(list)
    for row in rows.orderBy("question_id", "position").collect():
        listed[row.question_id].append(row.user_id)
    assert set(listed) == {7, 20, 30}
    assert listed[7][0] == 101
    assert listed[20][0] == 100 and 103 not in listed[20]
    assert listed[30][0] == 99 and all(len(users) == 3 for users in listed.values())


def test_nobody_to_suggest(spark):
    questions = spark.createDataFrame([question(1, 5, "a title")], QUESTIONS)
    assert suggest_answerers(questions, spark.createDataFrame([], ANSWERS)).count() == 0


def test_experts_of_a_language(spark):
    questions = [question(1, 5, body="Java and SQL"), question(1, 5, body="Java and SQL"), question(2, 5, body="SQL")]
    answers = [answer(1, 1, 7, 3), answer(2, 2, 7, 1), answer(3, 2, 8, 7), answer(4, 2, None, 50), answer(5, 1, 9, 3)]
    answers += [answer(6, 2, 5, 0), answer(6, 2, 5, 0), answer(7, 99, 5, 100)]
    frames = spark.createDataFrame(questions, QUESTIONS), spark.createDataFrame(answers, ANSWERS)
    # Question 1 stands twice, so its answers count twice; 7 and 8 earned as much for SQL.
    assert sorted(map(tuple, language_experts(*frames, ["Java", "SQL", "C#"], k=3).collect())) == [
        ("Java", 1, 7, 2, 6),
        ("Java", 2, 9, 2, 6),
        ("SQL", 1, 7, 3, 7),
        ("SQL", 2, 8, 1, 7),
        ("SQL", 3, 9, 2, 6),
    ]


def test_answer_rates_of_a_language(spark):
    import datetime as dt

    first, second = dt.date(2010, 1, 1), dt.date(2010, 1, 2)
    questions = [(i, 5, day, None, 0, None, "SQL") for i, day in [(1, first), (1, second), (2, None), (3, first)]]
    answers = [(i, 1, None, second, 0, None) for i in range(5)] + [(9, 2, 6, None, 0, None), (10, 1, 6, None, 0, None)]
    frames = spark.createDataFrame(questions, QUESTIONS), spark.createDataFrame(answers, ANSWERS)
    assert [tuple(r) for r in language_answer_rates(*frames, ["SQL", "Go"]).collect()] == [("SQL", 4, 3, 2, 1, 0.75)]


def test_segments_of_few_users(spark):
    questions = spark.createDataFrame([question(1, 5), question(2, 6)], QUESTIONS)
    none = spark.createDataFrame([], ANSWERS)
    assert len({row.segment for row in user_behavior_segments(questions, none).collect()}) == 1
    assert user_behavior_segments(questions.limit(0), none).count() == 0

"""Questions joined with their answers: counts, well-answered questions, threads.

Answers are aggregated per question before any join (partial aggregation runs
map-side, so a mega-thread costs one row per task), and joins are equi-joins
on ``question_id`` left for the planner: sort-merge by default, a broadcast
only when adaptive execution measures one side as small at run time, and
adaptive skew-join splitting for the few questions that draw huge threads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.ranking import top_k

QUESTION_COLUMNS = ["question_id", "user_id", "creation_date", "closed_date", "score", "title", "body"]
ANSWER_RENAMES = {
    "user_id": "answer_user_id",
    "creation_date": "answer_date",
    "score": "answer_score",
    "body": "answer_body",
}


def answers_per_question(answers: DataFrame) -> DataFrame:
    """Answer rows per question id, NULL parents forming one group.

    Ownerless, orphan and repeated answers all count; questions are not read.
    """
    return answers.groupBy("question_id").agg(F.count(F.lit(1)).alias("answer_count"))


def answered_questions(questions: DataFrame, counts: DataFrame) -> DataFrame:
    """Every question row that has at least one answer, with its answer count.

    An inner join on a non-NULL id: unanswered questions and orphan answers
    drop out, and a repeated question row keeps one row per copy.
    """
    return questions.join(
        counts.where(F.col("question_id").isNotNull()), "question_id", "inner"
    ).select(*QUESTION_COLUMNS, "answer_count")


def well_answered_questions(questions: DataFrame, answers: DataFrame, more_than: int = 5) -> DataFrame:
    """Full question rows with strictly more than ``more_than`` answers.

    The threshold applies to the per-question counts before the join, so only
    qualifying ids meet the question table.
    """
    counts = answers_per_question(answers).where(F.col("answer_count") > more_than)
    return answered_questions(questions, counts)


def well_answered_total(well_answered: DataFrame) -> DataFrame:
    """One row: how many question rows qualify (repeated rows count per copy)."""
    return well_answered.agg(F.count(F.lit(1)).alias("question_count"))


_PREVIEW_COLUMNS = ["question_id", "user_id", "creation_date", "closed_date", "score", "title", "answer_count"]


def _tie_breakers():
    return [
        F.col("question_id").asc(),
        F.col("score").asc_nulls_first(),
        F.col("closed_date").asc_nulls_first(),
        F.col("creation_date").asc_nulls_first(),
        F.col("user_id").asc_nulls_first(),
        F.col("title").asc_nulls_first(),
    ]


def least_answered_questions(well_answered: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` qualifying questions with the fewest answers, then by id."""
    rows = well_answered.select(*_PREVIEW_COLUMNS)
    ranked = top_k(rows, [F.col("answer_count").asc(), *_tie_breakers()], k)
    return ranked.select("position", *_PREVIEW_COLUMNS)


def most_answered_questions(well_answered: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` qualifying questions with the most answers, then by id."""
    rows = well_answered.select(*_PREVIEW_COLUMNS)
    ranked = top_k(rows, [F.col("answer_count").desc(), *_tie_breakers()], k)
    return ranked.select("position", *_PREVIEW_COLUMNS)


def prefixed_answers(answers: DataFrame) -> DataFrame:
    """Answers with the columns that clash with question columns renamed."""
    return answers.withColumnsRenamed(ANSWER_RENAMES)


def threads(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Every (question row, answer row) pair with equal, non-NULL question id.

    Repeated rows on either side multiply, as an inner join does.
    """
    return questions.join(prefixed_answers(answers), "question_id", "inner").select(
        *QUESTION_COLUMNS, "answer_id", "answer_user_id", "answer_date", "answer_score", "answer_body"
    )


def same_day_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Thread rows whose answer is dated on the question's calendar day.

    The date equality becomes part of the join key, so only same-day pairs
    are ever produced, and bodies are never read.
    """
    q = questions.select("question_id", "user_id", "creation_date").where(
        F.col("creation_date").isNotNull()
    )
    a = answers.select(
        "question_id",
        F.col("creation_date"),
        "answer_id",
        F.col("user_id").alias("answer_user_id"),
    ).where(F.col("creation_date").isNotNull())
    return q.join(a, ["question_id", "creation_date"], "inner").select(
        "question_id", "user_id", "creation_date", "answer_id", "answer_user_id"
    )


def first_answer_delay(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Days from asking to the first answer, per answered question id.

    Both sides are reduced to one row per question id first (earliest dated
    question row, earliest dated answer), so the join is one-to-one. An answer
    dated before its question gives a negative delay.
    """
    asked = (
        questions.where(F.col("question_id").isNotNull() & F.col("creation_date").isNotNull())
        .groupBy("question_id")
        .agg(F.min("creation_date").alias("asked_date"))
    )
    answered = (
        answers.where(F.col("question_id").isNotNull() & F.col("creation_date").isNotNull())
        .groupBy("question_id")
        .agg(F.min("creation_date").alias("first_answer_date"))
    )
    return asked.join(answered, "question_id", "inner").select(
        "question_id",
        "asked_date",
        "first_answer_date",
        F.datediff("first_answer_date", "asked_date").alias("delay_days"),
    )


def best_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Each answered question's top-scored answer and its lead over the next.

    The best answer has the highest score, ties going to the smaller answer id;
    ``runner_up_score`` is the highest score among the question's answers with
    another id (repeated copies of the best answer do not count; NULL when
    there is none), and ``margin`` the difference. Only answers
    whose question exists count, as in the threads; both steps are
    aggregations per question, so a huge thread is reduced map-side.
    """
    known = questions.select("question_id").where(F.col("question_id").isNotNull()).distinct()
    scored = answers.select("question_id", "answer_id", "score").join(known, "question_id", "left_semi")
    best = scored.groupBy("question_id").agg(
        F.max_by(F.struct("score", "answer_id"), F.struct(F.col("score"), -F.col("answer_id"))).alias("best"),
        F.count(F.lit(1)).alias("answer_count"),
    ).select(
        "question_id",
        F.col("best.answer_id").alias("best_answer_id"),
        F.col("best.score").alias("best_score"),
        "answer_count",
    )
    others = (
        scored.join(best.select("question_id", "best_answer_id"), "question_id")
        .where(F.col("answer_id") != F.col("best_answer_id"))
        .groupBy("question_id")
        .agg(F.max("score").alias("runner_up_score"))
    )
    return best.join(others, "question_id", "left").select(
        "question_id",
        "best_answer_id",
        "best_score",
        "runner_up_score",
        (F.col("best_score") - F.col("runner_up_score")).alias("margin"),
        "answer_count",
    )


def closed_share_by_year(questions: DataFrame) -> DataFrame:
    """Per year of question creation: question rows, closed ones and their share.

    A row counts as closed when its closing date is known. Rows without a
    creation date form the NULL year. One aggregation, partial sums map-side.
    """
    closed = F.col("closed_date").isNotNull()
    return (
        questions.groupBy(F.year("creation_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("questions"), F.count_if(closed).alias("closed"))
        .withColumn("closed_share", F.col("closed") / F.col("questions"))
    )

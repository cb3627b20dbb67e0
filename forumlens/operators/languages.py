"""Who answers questions about each programming language, and how well they get answered.

A question belongs to every language that its body mentions. Answers are summed up
per question before they meet the mentions, so a huge thread is a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import mentioned_terms


def language_experts(questions: DataFrame, answers: DataFrame, vocabulary: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` users whose answers earned most for each language.

    Repeated question and answer rows count each time, as in the threads. Users are
    ordered by score, then number of answers, then id.
    """
    mentions = questions.select("question_id", F.explode(mentioned_terms("body", vocabulary)).alias("keyword"))
    asked = mentions.groupBy("question_id", "keyword").agg(F.count(F.lit(1)).alias("copies"))
    given = answers.where(F.col("user_id").isNotNull()).groupBy("question_id", "user_id")
    given = given.agg(F.count(F.lit(1)).alias("answers"), F.sum("score").alias("score"))
    earned = (
        given.join(asked, "question_id")
        .groupBy("keyword", "user_id")
        .agg(
            F.sum(F.col("answers") * F.col("copies")).alias("answer_count"),
            F.sum(F.col("score") * F.col("copies")).alias("total_score"),
        )
    )
    # Each task keeps its own first k users of a language, so few rows are ranked together.
    order = Window.partitionBy("keyword").orderBy(F.desc("total_score"), F.desc("answer_count"), "user_id")
    ranked = earned.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("keyword", "position", "user_id", "answer_count", "total_score")


def language_answer_rates(
    questions: DataFrame, answers: DataFrame, vocabulary: Sequence[str], more_than: int = 5
) -> DataFrame:
    """Questions about each language: all, answered, well answered and answered on their day.

    One summary of the answers to each question settles all three: their number, and
    the days they came on. Repeated question rows count each time.
    """
    summary = answers.where(F.col("question_id").isNotNull()).groupBy("question_id")
    summary = summary.agg(F.count(F.lit(1)).alias("answers"), F.collect_set("creation_date").alias("days"))
    mentioning = questions.select(
        "question_id", "creation_date", mentioned_terms("body", vocabulary).alias("keywords")
    ).where(F.size("keywords") > 0)
    found = mentioning.join(summary, "question_id", "left").select(
        F.explode("keywords").alias("keyword"),
        F.col("answers").isNotNull().alias("answered"),
        (F.col("answers") > more_than).alias("well_answered"),
        F.array_contains("days", F.col("creation_date")).alias("same_day"),
    )
    counts = found.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("question_count"),
        *(F.count_if(name).alias(f"{name}_count") for name in ["answered", "well_answered", "same_day"]),
    )
    return counts.withColumn("answered_share", F.col("answered_count") / F.col("question_count"))

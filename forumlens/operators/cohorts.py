"""User cohorts drawn from threads: prolific answerers, same-day askers, active users.

Thread-based counts are computed without materialising the threads: one side
of the join is first reduced to "how many rows share this key", and each row
of the other side is weighted by that multiplicity. The result equals counting
the joined rows (repeats multiply exactly as in the join) while bodies are
never read and a mega-thread arrives at the join as a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.ranking import top_k


def answerer_stats(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per answerer over thread rows: how many and their summed answer score.

    Orphan answers drop out (no question); ownerless answers pool under a
    NULL user.
    """
    # Both sides come straight from a shuffle, so a hot thread can be split.
    asked = questions.select("question_id")
    joined = answers.select("question_id", "user_id", "score").join(asked, "question_id", "inner")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("answer_count"), F.sum(F.col("score").cast("long")).alias("total_score")
    )


def prolific_answerers(stats: DataFrame, answers_above: int = 50, score_above: int = 500) -> DataFrame:
    """Answerers with strictly more than ``answers_above`` answers or a total
    score strictly above ``score_above``; the NULL user stays when it passes."""
    return stats.where(
        (F.col("answer_count") > answers_above) | (F.col("total_score") > score_above)
    ).select("user_id", "answer_count", "total_score")


def answerers_by_count(prolific: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` qualifying answerers with the fewest answers."""
    order = [F.col("answer_count").asc(), F.col("total_score").asc(), F.col("user_id").asc_nulls_first()]
    return top_k(prolific, order, k).select("user_id", "answer_count", "total_score", "position")


def answerers_by_score(prolific: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` qualifying answerers with the lowest score totals."""
    order = [F.col("total_score").asc(), F.col("answer_count").asc(), F.col("user_id").asc_nulls_first()]
    return top_k(prolific, order, k).select("user_id", "answer_count", "total_score", "position")


def _dated(df: DataFrame, *cols) -> DataFrame:
    return df.select("question_id", "creation_date", *cols).where(
        F.col("question_id").isNotNull() & F.col("creation_date").isNotNull()
    )


def same_day_counts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Same-day answers received per asker, pooled over all their questions.

    Answers are first counted per (question, day); each question row then
    picks up the count for its own creation day.
    """
    per_day = (
        _dated(answers)
        .groupBy("question_id", "creation_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = _dated(questions, "user_id").join(per_day, ["question_id", "creation_date"], "inner")
    return pairs.groupBy("user_id").agg(F.sum("n").cast("long").alias("same_day_count"))


def same_day_askers(counts: DataFrame, more_than: int = 5) -> DataFrame:
    """Askers with strictly more than ``more_than`` same-day answers."""
    return counts.where(F.col("same_day_count") > more_than).select("user_id", "same_day_count")


def same_day_answerers(questions: DataFrame, answers: DataFrame, more_than: int = 5) -> DataFrame:
    """Answerers with strictly more than ``more_than`` answers written on the
    question's own day (self-answers and repeated rows count)."""
    copies = (
        _dated(questions)
        .groupBy("question_id", "creation_date")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    pairs = _dated(answers, "user_id").join(copies, ["question_id", "creation_date"], "inner")
    return (
        pairs.groupBy("user_id")
        .agg(F.sum("copies").cast("long").alias("same_day_count"))
        .where(F.col("same_day_count") > more_than)
    )


def askers_by_same_day(askers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` qualifying askers with the fewest same-day answers."""
    order = [F.col("same_day_count").asc(), F.col("user_id").asc_nulls_first()]
    return top_k(askers, order, k).select("position", "user_id", "same_day_count")


def active_users(prolific: DataFrame, askers: DataFrame, distinct: bool = False) -> DataFrame:
    """Prolific answerers followed by same-day askers, NULL removed.

    By default a user in both lists appears twice (a plain union);
    ``distinct=True`` lists each user once.
    """
    users = (
        prolific.select("user_id")
        .unionByName(askers.select("user_id"))
        .where(F.col("user_id").isNotNull())
    )
    return users.distinct() if distinct else users


def active_users_first(active: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` active users by id; a user listed twice fills two positions."""
    return top_k(active, [F.col("user_id").asc()], k).select("position", "user_id")


def user_activity_summary(questions: DataFrame, answers: DataFrame, active_distinct: DataFrame) -> DataFrame:
    """Per user: rows asked and answered, score sums, first/last post date, active flag.

    Both tables are reduced to one row per user in one aggregation over their
    union; the active set joins on the already user-partitioned result.
    """
    posts = questions.select(
        "user_id", "creation_date", "score", F.lit(True).alias("is_question")
    ).unionByName(
        answers.select("user_id", "creation_date", "score", F.lit(False).alias("is_question"))
    ).where(F.col("user_id").isNotNull())
    q = F.col("is_question")
    summary = posts.groupBy("user_id").agg(
        F.count_if(q).cast("long").alias("questions_asked"),
        F.count_if(~q).cast("long").alias("answers_given"),
        F.coalesce(F.sum(F.when(q, F.col("score"))), F.lit(0)).cast("long").alias("question_score"),
        F.coalesce(F.sum(F.when(~q, F.col("score"))), F.lit(0)).cast("long").alias("answer_score"),
        F.min("creation_date").alias("first_post_date"),
        F.max("creation_date").alias("last_post_date"),
    )
    flagged = active_distinct.select("user_id", F.lit(True).alias("active"))
    return summary.join(flagged, "user_id", "left").select(
        "user_id",
        "questions_asked",
        "answers_given",
        "question_score",
        "answer_score",
        "first_post_date",
        "last_post_date",
        F.coalesce(F.col("active"), F.lit(False)).alias("active"),
    )


def monthly_activity(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Posts and distinct posting users per calendar month and post type.

    Undated posts are left out; ownerless posts count as posts but not as
    users. The distinct count is exact: users are first grouped per
    (month, type, user), so a prolific user adds one row per month.
    """
    posts = questions.select(F.lit("question").alias("post_type"), "user_id", "creation_date").unionByName(
        answers.select(F.lit("answer").alias("post_type"), "user_id", "creation_date")
    ).where(F.col("creation_date").isNotNull())
    return posts.groupBy(F.trunc("creation_date", "month").alias("month"), "post_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


def user_retention(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time posters and how many post again later.

    A user's cohort is the month of their first dated post (question or
    answer). For every cohort and every later month offset with activity,
    ``active_users`` counts the cohort's users posting in that month;
    offset 0 is the cohort itself, so its count is the cohort size.

    Posts are first reduced to distinct (user, month) rows, so the busiest
    user adds one row per active month, not one per post.
    """
    months = (
        questions.select("user_id", "creation_date")
        .unionByName(answers.select("user_id", "creation_date"))
        .where(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull())
        .select("user_id", F.trunc("creation_date", "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    offsets = months.join(first, "user_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_after"),
        "user_id",
    )
    return offsets.groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("active_users")
    )

"""User score ledgers: running, daily, total and per-period scores.

A post's whole score is credited to its owner on its creation date. All jobs
start from the ledger, the union of owned questions and answers, and read
only its five narrow columns.

Running totals are computed as a segmented prefix sum so that a user who owns
a large share of all posts never lands in one task: rows are summed per
(user, day, post type) segment, a per-user window runs over those segment
sums (at most two per day plus the undated ones), and each segment then adds
its own offset to a running sum over its rows.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.cleaning import day_first_date, day_first_literal

LEDGER_COLUMNS = ["user_id", "creation_date", "score", "post_type", "post_id"]
DEFAULT_START = "01-01-2008"
DEFAULT_END = "01-01-2009"
# Stand-in day for undated rows inside segment keys; the undated flag beside
# it keeps them apart from rows really dated on this day.
_ANY_DAY = datetime.date(1970, 1, 1)


def score_ledger(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Owned answers and questions as (user, date, score, post type, post id).

    Every owned row stays (repeats, re-exports, orphans, NULL dates);
    ownerless posts are left out.
    """
    owned_answers = answers.where(F.col("user_id").isNotNull()).select(
        "user_id", "creation_date", "score", F.lit("answer").alias("post_type"),
        F.col("answer_id").alias("post_id"),
    )
    owned_questions = questions.where(F.col("user_id").isNotNull()).select(
        "user_id", "creation_date", "score", F.lit("question").alias("post_type"),
        F.col("question_id").alias("post_id"),
    )
    return owned_answers.unionByName(owned_questions)


def running_user_scores(ledger: DataFrame) -> DataFrame:
    """Each ledger row with the user's cumulative score through that row.

    Rows sort by date (NULL first), post type ('answer' first), post id and
    score; fully equal rows each get their own step of the running sum.

    The ledger is shuffled once, on the segment key (user, undated flag, day,
    post type): the running sums within segments and the segment totals, which are
    the last of these sums, read the same shuffle. Only the totals move again, to be
    accumulated per user.
    """
    seg_keys = ["user_id", "undated", "day", "post_type"]
    keyed = ledger.select(
        "user_id",
        F.col("creation_date").isNull().alias("undated"),
        F.coalesce(F.col("creation_date"), F.lit(_ANY_DAY)).alias("day"),
        "post_type",
        "post_id",
        "score",
    )
    order = Window.partitionBy(*seg_keys).orderBy(F.col("post_id").asc(), F.col("score").asc())
    local = keyed.withColumn("step", F.row_number().over(order)).withColumn(
        "local_total", F.sum("score").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    segments = local.groupBy(*seg_keys).agg(F.max_by("local_total", "step").alias("segment_score"))
    before = (
        Window.partitionBy("user_id")
        .orderBy(F.col("undated").desc(), F.col("day").asc(), F.col("post_type").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = segments.select(
        *seg_keys, F.coalesce(F.sum("segment_score").over(before), F.lit(0)).alias("offset")
    )
    return local.join(offsets, seg_keys, "inner").select(
        "user_id",
        F.when(~F.col("undated"), F.col("day")).alias("creation_date"),
        "score",
        "post_type",
        "post_id",
        (F.col("offset") + F.col("local_total")).cast("long").alias("total_score"),
    )


def daily_user_scores(ledger: DataFrame) -> DataFrame:
    """One row per user and posting day: that day's score and the running total.

    A NULL date is its own day and sorts first. The window runs over at most
    one row per day, so even the busiest user stays small.
    """
    days = ledger.groupBy("user_id", "creation_date").agg(
        F.sum("score").cast("long").alias("day_score")
    )
    through = (
        Window.partitionBy("user_id")
        .orderBy(F.col("creation_date").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.withColumn("total_score", F.sum("day_score").over(through))


def user_score_totals(ledger: DataFrame) -> DataFrame:
    """Each user's summed ledger score, NULL dates and orphan answers included."""
    return ledger.groupBy("user_id").agg(F.sum("score").cast("long").alias("total_score"))


def _in_range(ledger: DataFrame, start: str, end: str) -> DataFrame:
    lo, hi = day_first_literal(start), day_first_literal(end)
    rows = ledger.where(F.col("creation_date").between(F.lit(lo), F.lit(hi)))
    return rows.groupBy("user_id").agg(F.sum("score").cast("long").alias("total_score"))


def user_scores_in_range(
    ledger: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, include_answers: bool = True
) -> DataFrame:
    """Per user, the score of ledger rows dated in [start, end], both days included.

    Bounds are day-first text (``dd-MM-yyyy``; ISO also accepted); a bad bound
    raises instead of matching nothing. ``include_answers=False`` counts
    questions only.
    """
    rows = ledger if include_answers else ledger.where(F.col("post_type") == "question")
    return _in_range(rows, start, end)


def question_scores_in_range(ledger: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """As :func:`user_scores_in_range` with only questions counted."""
    return user_scores_in_range(ledger, start, end, include_answers=False)


def period_bounds(periods: DataFrame) -> DataFrame:
    """Day-first period bounds parsed into dates, with a validity flag."""
    parsed = periods.select(
        "period_id",
        day_first_date("start_text").alias("start_date"),
        day_first_date("end_text").alias("end_date"),
    )
    valid = F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False))
    return parsed.withColumn("valid", valid)


def period_user_scores(ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every user's score per valid period, in one pass over the ledger.

    The ledger is reduced to daily sums per user, and each valid period is
    expanded into its days, turning the range condition into an equi-join on
    the date. The expanded table depends only on the periods, never on the
    posts; Spark picks the join from its size.
    """
    days = (
        bounds.where("valid")
        .select("period_id", F.explode(F.sequence("start_date", "end_date")).alias("creation_date"))
    )
    daily = (
        ledger.where(F.col("creation_date").isNotNull())
        .groupBy("user_id", "creation_date")
        .agg(F.sum("score").alias("day_score"))
    )
    return (
        daily.join(days, "creation_date", "inner")
        .groupBy("period_id", "user_id")
        .agg(F.sum("day_score").cast("long").alias("total_score"))
    )

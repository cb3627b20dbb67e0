"""When users are active: sessions of posts, active users of any range, time to an answer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.cleaning import exact_time, lenient_id
from forumlens.operators.threads import first_answer_delay

# Logarithm of the size of a daily sketch: 2**14 bytes, for a standard error of 0.8 %.
SKETCH_SIZE = 14
_DAY = 24 * 60 * 60 * 1_000_000


def _sessions(posts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Merge stretches of posts that follow each other by less than ``gap`` microseconds."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    pause = F.col("start") - F.lag("end").over(order)
    numbered = posts.withColumn("opens", F.coalesce(pause >= gap, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("session", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "session").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("question_count").alias("question_count"),
        F.sum("answer_count").alias("answer_count"),
    )


def user_sessions(raw_questions: DataFrame, raw_answers: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of posts less than ``gap_minutes`` apart, by the exact times of raw posts.

    Posts without a typed owner or an exact time take no part; repeated rows count each
    time. The posts of each day are merged first, so that even the busiest user brings
    few stretches to the merge over all days.
    """
    posts = raw_questions.select("OwnerUserId", "CreationDate", F.lit(1).alias("question_count")).unionByName(
        raw_answers.select("OwnerUserId", "CreationDate", F.lit(0).alias("question_count"))
    )
    at = F.unix_micros(exact_time("CreationDate"))
    timed = posts.select(
        lenient_id("OwnerUserId").alias("user_id"),
        at.alias("start"),
        at.alias("end"),
        "question_count",
        (1 - F.col("question_count")).alias("answer_count"),
    ).where("user_id is not null and start is not null")
    gap = gap_minutes * 60 * 1_000_000
    daily = _sessions(timed.withColumn("day", F.floor(F.col("start") / _DAY)), ["user_id", "day"], gap)
    whole = _sessions(daily.drop("session", "day"), ["user_id"], gap)
    return whole.select(
        "user_id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "question_count",
        "answer_count",
    )


def daily_user_sketches(ledger: DataFrame) -> DataFrame:
    """A summary of the users of each day, which can be merged with those of other days."""
    dated = ledger.where(F.col("creation_date").isNotNull())
    return dated.groupBy("creation_date").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))


def active_users_in_ranges(sketches: DataFrame, bounds: DataFrame) -> DataFrame:
    """Estimated distinct users of each valid range of ``bounds``, from the daily summaries alone."""
    valid = bounds.where("valid")
    days = valid.select("period_id", F.explode(F.sequence("start_date", "end_date")).alias("creation_date"))
    merged = days.join(sketches, "creation_date").groupBy("period_id").agg(F.hll_union_agg("users").alias("users"))
    estimate = F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("bigint")
    return valid.select("period_id").join(merged, "period_id", "left").select("period_id", estimate.alias("active_users"))


def answer_waiting_curve(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """The share of questions still without an answer after each number of days.

    Questions that were never answered count as waiting until the last day of the data
    (the Kaplan-Meier estimate). Each question id counts once; an answer dated before
    its question came after 0 days. Questions without a date, or with undated answers
    alone, take no part.
    """
    dates = questions.select("creation_date").union(answers.select("creation_date"))
    last = dates.agg(F.max("creation_date")).first()[0]
    asked = questions.where(F.col("creation_date").isNotNull()).select("question_id", "creation_date")
    never = asked.join(answers.select("question_id"), "question_id", "left_anti").groupBy("question_id")
    waiting = never.agg(F.datediff(F.lit(last), F.min("creation_date")).alias("days"))
    answered = first_answer_delay(questions, answers).select(F.greatest("delay_days", F.lit(0)).alias("days"))

    ended = answered.withColumn("answered", F.lit(1)).union(waiting.select("days", F.lit(0)))
    by_day = ended.groupBy("days").agg(F.count(F.lit(1)).alias("ended"), F.sum("answered").alias("answered_count"))
    # From here on there is at most one row for each day that the data span.
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    counted = by_day.withColumn("waiting_count", F.sum("ended").over(later)).where("answered_count > 0")
    left = F.product(1 - F.col("answered_count") / F.col("waiting_count")).over(earlier)
    return counted.select("days", "waiting_count", "answered_count", left.alias("waiting_share"))

"""Dataset jobs over the user score ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import scores as ops
from forumlens.operators.ranking import top_k
from forumlens.plans.inputs import CLEANED_POSTS_SQL, LEDGER_SQL, ledger
from forumlens.sources.raw import read_raw


def score_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every owned post as a dated score."""
    return ledger(spark, data_dir)


def running_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's cumulative score, post by post."""
    return ops.running_user_scores(ledger(spark, data_dir))


def daily_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's score per posting day and running total through it."""
    return ops.daily_user_scores(ledger(spark, data_dir))


def user_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's total score."""
    return ops.user_score_totals(ledger(spark, data_dir))


def user_scores_in_range(
    spark: SparkSession, data_dir: str, start: str = ops.DEFAULT_START, end: str = ops.DEFAULT_END
) -> DataFrame:
    """Each user's score in a date range (default the year 2008, both ends included)."""
    return ops.user_scores_in_range(ledger(spark, data_dir), start, end)


def user_scores_in_range_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty users by id with their in-range score."""
    scores = user_scores_in_range(spark, data_dir)
    return top_k(scores, [F.col("user_id").asc()], 20).select("position", "user_id", "total_score")


def question_scores_in_range(
    spark: SparkSession, data_dir: str, start: str = ops.DEFAULT_START, end: str = ops.DEFAULT_END
) -> DataFrame:
    """Each user's question score in a date range."""
    return ops.question_scores_in_range(ledger(spark, data_dir), start, end)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods with parsed bounds and a validity flag."""
    return ops.period_bounds(read_raw(spark, data_dir, "report_periods"))


def period_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's score per valid report period."""
    return ops.period_user_scores(ledger(spark, data_dir), period_bounds(spark, data_dir))


_WITH_LEDGER = f"WITH {CLEANED_POSTS_SQL},{LEDGER_SQL}"

SCORE_LEDGER_SQL = f"""{_WITH_LEDGER}
SELECT * FROM ledger
"""

RUNNING_USER_SCORES_SQL = f"""{_WITH_LEDGER}
SELECT user_id, creation_date, score, post_type, post_id,
       CAST(sum(score) OVER (PARTITION BY user_id
            ORDER BY creation_date ASC NULLS FIRST, post_type, post_id, score
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_score
FROM ledger
"""

DAILY_USER_SCORES_SQL = f"""{_WITH_LEDGER}
SELECT user_id, creation_date, day_score,
       CAST(sum(day_score) OVER (PARTITION BY user_id ORDER BY creation_date ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_score
FROM (SELECT user_id, creation_date, CAST(sum(score) AS BIGINT) AS day_score
      FROM ledger GROUP BY user_id, creation_date)
"""

USER_SCORE_TOTALS_SQL = f"""{_WITH_LEDGER}
SELECT user_id, CAST(sum(score) AS BIGINT) AS total_score FROM ledger GROUP BY user_id
"""

USER_SCORES_IN_RANGE_SQL = f"""{_WITH_LEDGER}
SELECT user_id, CAST(sum(score) AS BIGINT) AS total_score FROM ledger
WHERE creation_date BETWEEN DATE '2008-01-01' AND DATE '2009-01-01'
GROUP BY user_id
"""

USER_SCORES_IN_RANGE_FIRST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS position, user_id, total_score
FROM ({USER_SCORES_IN_RANGE_SQL}) ORDER BY position LIMIT 20
"""

QUESTION_SCORES_IN_RANGE_SQL = f"""{_WITH_LEDGER}
SELECT user_id, CAST(sum(score) AS BIGINT) AS total_score FROM ledger
WHERE post_type = 'question' AND creation_date BETWEEN DATE '2008-01-01' AND DATE '2009-01-01'
GROUP BY user_id
"""

PERIOD_BOUNDS_SQL = """
WITH parsed AS (
  SELECT period_id,
         CASE WHEN regexp_full_match(start_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_CAST(try_strptime(start_text, '%d-%m-%Y') AS DATE)
              WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_text AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_CAST(try_strptime(end_text, '%d-%m-%Y') AS DATE)
              WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_text AS DATE) END AS end_date
  FROM report_periods
)
SELECT period_id, start_date, end_date, coalesce(start_date <= end_date, false) AS valid FROM parsed
"""

PERIOD_USER_SCORES_SQL = f"""{_WITH_LEDGER},
bounds AS ({PERIOD_BOUNDS_SQL})
SELECT b.period_id, l.user_id, CAST(sum(l.score) AS BIGINT) AS total_score
FROM bounds b JOIN ledger l ON l.creation_date BETWEEN b.start_date AND b.end_date
WHERE b.valid
GROUP BY b.period_id, l.user_id
"""

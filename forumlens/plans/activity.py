"""Dataset jobs on when users are active and how long questions wait."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import activity as ops
from forumlens.plans.inputs import (
    CLEANED_POSTS_SQL,
    LEDGER_SQL,
    answers,
    ledger,
    owner_sql,
    questions,
    raw_answers,
    raw_questions,
)
from forumlens.plans.scores import PERIOD_BOUNDS_SQL, period_bounds
from forumlens.plans.threads import FIRST_ANSWER_DELAY_SQL
from forumlens.session import fresh_path


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's posts in sessions of activity."""
    return ops.user_sessions(raw_questions(spark, data_dir), raw_answers(spark, data_dir), gap_minutes)


def active_users_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users of each report period, from stored daily summaries."""
    path = fresh_path(spark, "daily_users")
    ops.daily_user_sketches(ledger(spark, data_dir)).write.parquet(path)
    return ops.active_users_in_ranges(spark.read.parquet(path), period_bounds(spark, data_dir))


def answer_waiting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of questions still waiting for an answer after each number of days."""
    return ops.answer_waiting_curve(questions(spark, data_dir), answers(spark, data_dir))


USER_SESSIONS_SQL = f"""
WITH posts AS (
  SELECT OwnerUserId, CreationDate, 1 AS q FROM raw_questions
  UNION ALL SELECT OwnerUserId, CreationDate, 0 FROM raw_answers
),
timed AS (
  SELECT {owner_sql('OwnerUserId')} AS user_id, q,
         CASE WHEN regexp_full_match(CreationDate,
           '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
         THEN epoch_us(TRY_CAST(CreationDate AS TIMESTAMPTZ)) END AS moment
  FROM posts
),
opened AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) >= 1800000000, true) AS opens
  FROM timed WHERE user_id IS NOT NULL AND moment IS NOT NULL
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY moment ROWS UNBOUNDED PRECEDING) AS session FROM opened
)
SELECT user_id, make_timestamp(min(moment)) AS session_start, make_timestamp(max(moment)) AS session_end,
       CAST(sum(q) AS BIGINT) AS question_count, CAST(sum(1 - q) AS BIGINT) AS answer_count
FROM numbered GROUP BY user_id, session
"""

# The exact numbers that active_users_any_range estimates.
DISTINCT_USERS_OF_PERIODS_SQL = f"""
WITH {CLEANED_POSTS_SQL},{LEDGER_SQL},
bounds AS ({PERIOD_BOUNDS_SQL})
SELECT b.period_id, count(DISTINCT l.user_id) AS active_users
FROM bounds b LEFT JOIN ledger l ON l.creation_date BETWEEN b.start_date AND b.end_date
WHERE b.valid GROUP BY b.period_id
"""

ANSWER_WAITING_CURVE_SQL = f"""
WITH {CLEANED_POSTS_SQL},
last_day AS (
  SELECT max(creation_date) AS last FROM (SELECT creation_date FROM questions UNION ALL SELECT creation_date FROM answers)
),
waits AS (
  SELECT greatest(delay_days, 0) AS days, 1 AS answered FROM ({FIRST_ANSWER_DELAY_SQL})
  UNION ALL
  SELECT datediff('day', min(q.creation_date), any_value(last)), 0 FROM questions q, last_day
  WHERE q.creation_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM answers a WHERE a.question_id = q.question_id)
  GROUP BY q.question_id
),
by_day AS (SELECT days, count(*) AS ended, sum(answered) AS answered_count FROM waits GROUP BY days),
counted AS (SELECT *, sum(ended) OVER (ORDER BY days DESC) AS waiting_count FROM by_day)
SELECT CAST(days AS INTEGER) AS days, CAST(waiting_count AS BIGINT) AS waiting_count,
       CAST(answered_count AS BIGINT) AS answered_count,
       product(1 - answered_count / waiting_count) OVER (ORDER BY days) AS waiting_share
FROM counted WHERE answered_count > 0
"""

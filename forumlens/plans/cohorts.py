"""Dataset jobs finding prolific answerers, same-day askers and active users."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import cohorts as ops
from forumlens.plans.inputs import CLEANED_POSTS_SQL, answers, questions


def answerer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread rows and summed answer score per answerer (NULL pooled)."""
    return ops.answerer_stats(questions(spark, data_dir), answers(spark, data_dir))


def prolific_answerers(spark: SparkSession, data_dir: str, answers_above: int = 50, score_above: int = 500) -> DataFrame:
    """Answerers above either threshold."""
    return ops.prolific_answerers(answerer_stats(spark, data_dir), answers_above, score_above)


def answerers_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty qualifying answerers with the fewest answers."""
    return ops.answerers_by_count(prolific_answerers(spark, data_dir))


def answerers_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty qualifying answerers with the lowest score totals."""
    return ops.answerers_by_score(prolific_answerers(spark, data_dir))


def same_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day answers received per asker."""
    return ops.same_day_counts(questions(spark, data_dir), answers(spark, data_dir))


def same_day_askers(spark: SparkSession, data_dir: str, more_than: int = 5) -> DataFrame:
    """Askers with more than ``more_than`` same-day answers."""
    return ops.same_day_askers(same_day_counts(spark, data_dir), more_than)


def same_day_answerers(spark: SparkSession, data_dir: str, more_than: int = 5) -> DataFrame:
    """Answerers with more than ``more_than`` answers on the question's day."""
    return ops.same_day_answerers(questions(spark, data_dir), answers(spark, data_dir), more_than)


def askers_by_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty qualifying askers with the fewest same-day answers."""
    return ops.askers_by_same_day(same_day_askers(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Prolific answerers and same-day askers (duplicates kept unless ``distinct``)."""
    return ops.active_users(prolific_answerers(spark, data_dir), same_day_askers(spark, data_dir), distinct)


def active_users_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty active users by id."""
    return ops.active_users_first(active_users(spark, data_dir))


def active_users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active user once."""
    return active_users(spark, data_dir, distinct=True)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's asking and answering profile with the active flag."""
    return ops.user_activity_summary(
        questions(spark, data_dir), answers(spark, data_dir), active_users_distinct(spark, data_dir)
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct posting users per month and post type."""
    return ops.monthly_activity(questions(spark, data_dir), answers(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-post cohorts and their activity in later months."""
    return ops.user_retention(questions(spark, data_dir), answers(spark, data_dir))


_THREADS = f"""
WITH {CLEANED_POSTS_SQL},
threads AS (
  SELECT q.question_id, q.user_id, q.creation_date, a.user_id AS answer_user_id,
         a.creation_date AS answer_date, a.score AS answer_score
  FROM questions q JOIN answers a ON q.question_id = a.question_id
)"""

ANSWERER_STATS_SQL = f"""{_THREADS}
SELECT answer_user_id AS user_id, count(*) AS answer_count,
       CAST(sum(answer_score) AS BIGINT) AS total_score
FROM threads GROUP BY answer_user_id
"""

PROLIFIC_ANSWERERS_SQL = f"""
SELECT * FROM ({ANSWERER_STATS_SQL}) WHERE answer_count > 50 OR total_score > 500
"""

ANSWERERS_BY_COUNT_SQL = f"""
SELECT user_id, answer_count, total_score,
       CAST(row_number() OVER (ORDER BY answer_count, total_score, user_id NULLS FIRST) AS INTEGER) AS position
FROM ({PROLIFIC_ANSWERERS_SQL}) ORDER BY position LIMIT 20
"""

ANSWERERS_BY_SCORE_SQL = f"""
SELECT user_id, answer_count, total_score,
       CAST(row_number() OVER (ORDER BY total_score, answer_count, user_id NULLS FIRST) AS INTEGER) AS position
FROM ({PROLIFIC_ANSWERERS_SQL}) ORDER BY position LIMIT 20
"""

SAME_DAY_COUNTS_SQL = f"""{_THREADS}
SELECT user_id, count(*) AS same_day_count FROM threads
WHERE answer_date = creation_date GROUP BY user_id
"""

SAME_DAY_ASKERS_SQL = f"""
SELECT * FROM ({SAME_DAY_COUNTS_SQL}) WHERE same_day_count > 5
"""

SAME_DAY_ANSWERERS_SQL = f"""{_THREADS}
SELECT answer_user_id AS user_id, count(*) AS same_day_count FROM threads
WHERE answer_date = creation_date GROUP BY answer_user_id HAVING count(*) > 5
"""

ASKERS_BY_SAME_DAY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY same_day_count, user_id NULLS FIRST) AS INTEGER) AS position,
       user_id, same_day_count
FROM ({SAME_DAY_ASKERS_SQL}) ORDER BY position LIMIT 20
"""

ACTIVE_USERS_SQL = f"""
SELECT user_id FROM (
  SELECT user_id FROM ({PROLIFIC_ANSWERERS_SQL})
  UNION ALL
  SELECT user_id FROM ({SAME_DAY_ASKERS_SQL})
) WHERE user_id IS NOT NULL
"""

ACTIVE_USERS_FIRST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS position, user_id
FROM ({ACTIVE_USERS_SQL}) ORDER BY position LIMIT 20
"""

ACTIVE_USERS_DISTINCT_SQL = f"""
SELECT DISTINCT user_id FROM ({ACTIVE_USERS_SQL})
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {CLEANED_POSTS_SQL},
posts AS (
  SELECT user_id, creation_date, score, true AS is_question FROM questions WHERE user_id IS NOT NULL
  UNION ALL
  SELECT user_id, creation_date, score, false AS is_question FROM answers WHERE user_id IS NOT NULL
),
active AS ({ACTIVE_USERS_DISTINCT_SQL})
SELECT p.user_id,
       count(*) FILTER (WHERE is_question) AS questions_asked,
       count(*) FILTER (WHERE NOT is_question) AS answers_given,
       CAST(coalesce(sum(score) FILTER (WHERE is_question), 0) AS BIGINT) AS question_score,
       CAST(coalesce(sum(score) FILTER (WHERE NOT is_question), 0) AS BIGINT) AS answer_score,
       min(creation_date) AS first_post_date, max(creation_date) AS last_post_date,
       bool_or(a.user_id IS NOT NULL) AS active
FROM posts p LEFT JOIN active a ON p.user_id = a.user_id
GROUP BY p.user_id
"""

MONTHLY_ACTIVITY_SQL = f"""
WITH {CLEANED_POSTS_SQL},
posts AS (
  SELECT 'question' AS post_type, user_id, creation_date FROM questions
  UNION ALL
  SELECT 'answer', user_id, creation_date FROM answers
)
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, post_type,
       count(*) AS posts, count(DISTINCT user_id) AS distinct_users
FROM posts WHERE creation_date IS NOT NULL GROUP BY 1, 2
"""

USER_RETENTION_SQL = f"""
WITH {CLEANED_POSTS_SQL},
months AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', creation_date) AS DATE) AS month FROM (
    SELECT user_id, creation_date FROM questions UNION ALL SELECT user_id, creation_date FROM answers
  ) WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
),
first AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id)
SELECT f.cohort_month,
       CAST(datediff('month', f.cohort_month, m.month) AS INTEGER) AS months_after,
       count(*) AS active_users
FROM months m JOIN first f ON m.user_id = f.user_id
GROUP BY 1, 2
"""

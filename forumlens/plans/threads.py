"""Dataset jobs over questions and their answers.

Each job takes a session and a data folder holding the raw tables and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over the raw tables; the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import threads as ops
from forumlens.plans.inputs import CLEANED_POSTS_SQL, answers, questions


def answers_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer rows per question id (NULL parents pooled); questions not read."""
    return ops.answers_per_question(answers(spark, data_dir))


def answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question rows with at least one answer, with the answer count."""
    return ops.answered_questions(questions(spark, data_dir), ops.answers_per_question(answers(spark, data_dir)))


def well_answered_questions(spark: SparkSession, data_dir: str, more_than: int = 5) -> DataFrame:
    """Full question rows with more than ``more_than`` answers."""
    return ops.well_answered_questions(questions(spark, data_dir), answers(spark, data_dir), more_than)


def well_answered_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many question rows are well answered."""
    return ops.well_answered_total(well_answered_questions(spark, data_dir))


def least_answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty well-answered questions with the fewest answers."""
    return ops.least_answered_questions(well_answered_questions(spark, data_dir))


def most_answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty questions with the most answers."""
    return ops.most_answered_questions(well_answered_questions(spark, data_dir))


def threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question row paired with each of its answer rows."""
    return ops.threads(questions(spark, data_dir), answers(spark, data_dir))


def same_day_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread rows whose answer came on the question's calendar day."""
    return ops.same_day_answers(questions(spark, data_dir), answers(spark, data_dir))


def first_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from asking to the first answer, per answered question."""
    return ops.first_answer_delay(questions(spark, data_dir), answers(spark, data_dir))


def best_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered question's top-scored answer and its margin over the next."""
    return ops.best_answers(questions(spark, data_dir), answers(spark, data_dir))


def closed_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of questions closed, per year of creation."""
    return ops.closed_share_by_year(questions(spark, data_dir))


ANSWERS_PER_QUESTION_SQL = f"""
WITH {CLEANED_POSTS_SQL}
SELECT question_id, count(*) AS answer_count FROM answers GROUP BY question_id
"""

ANSWERED_QUESTIONS_SQL = f"""
WITH {CLEANED_POSTS_SQL},
counts AS (SELECT question_id, count(*) AS answer_count FROM answers GROUP BY question_id)
SELECT q.*, c.answer_count FROM questions q JOIN counts c ON q.question_id = c.question_id
"""

WELL_ANSWERED_QUESTIONS_SQL = f"""
WITH {CLEANED_POSTS_SQL},
counts AS (SELECT question_id, count(*) AS answer_count FROM answers GROUP BY question_id)
SELECT q.*, c.answer_count FROM questions q JOIN counts c ON q.question_id = c.question_id
WHERE c.answer_count > 5
"""

WELL_ANSWERED_TOTAL_SQL = f"""
SELECT count(*) AS question_count FROM ({WELL_ANSWERED_QUESTIONS_SQL})
"""

_PREVIEW = "question_id, user_id, creation_date, closed_date, score, title, answer_count"
_TIES = ("question_id ASC, score ASC NULLS FIRST, closed_date ASC NULLS FIRST, "
         "creation_date ASC NULLS FIRST, user_id ASC NULLS FIRST, title ASC NULLS FIRST")

LEAST_ANSWERED_QUESTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY answer_count ASC, {_TIES}) AS INTEGER) AS position, {_PREVIEW}
FROM ({WELL_ANSWERED_QUESTIONS_SQL})
ORDER BY position LIMIT 20
"""

MOST_ANSWERED_QUESTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY answer_count DESC, {_TIES}) AS INTEGER) AS position, {_PREVIEW}
FROM ({WELL_ANSWERED_QUESTIONS_SQL})
ORDER BY position LIMIT 20
"""

THREADS_SQL = f"""
WITH {CLEANED_POSTS_SQL}
SELECT q.question_id, q.user_id, q.creation_date, q.closed_date, q.score, q.title, q.body,
       a.answer_id, a.user_id AS answer_user_id, a.creation_date AS answer_date,
       a.score AS answer_score, a.body AS answer_body
FROM questions q JOIN answers a ON q.question_id = a.question_id
"""

SAME_DAY_ANSWERS_SQL = f"""
WITH {CLEANED_POSTS_SQL}
SELECT q.question_id, q.user_id, q.creation_date, a.answer_id, a.user_id AS answer_user_id
FROM questions q JOIN answers a ON q.question_id = a.question_id
WHERE a.creation_date = q.creation_date
"""

FIRST_ANSWER_DELAY_SQL = f"""
WITH {CLEANED_POSTS_SQL},
asked AS (SELECT question_id, min(creation_date) AS asked_date FROM questions
          WHERE question_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY question_id),
answered AS (SELECT question_id, min(creation_date) AS first_answer_date FROM answers
             WHERE question_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY question_id)
SELECT q.question_id, asked_date, first_answer_date,
       CAST(first_answer_date - asked_date AS INTEGER) AS delay_days
FROM asked q JOIN answered a ON q.question_id = a.question_id
"""

BEST_ANSWERS_SQL = f"""
WITH {CLEANED_POSTS_SQL},
scored AS (
  SELECT question_id, answer_id, score FROM answers
  WHERE question_id IN (SELECT question_id FROM questions WHERE question_id IS NOT NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, answer_id ASC) AS rn,
         count(*) OVER (PARTITION BY question_id) AS answer_count
  FROM scored
),
best AS (SELECT question_id, answer_id AS best_answer_id, score AS best_score, answer_count FROM ranked WHERE rn = 1),
others AS (
  SELECT s.question_id, max(s.score) AS runner_up_score
  FROM scored s JOIN best b ON s.question_id = b.question_id
  WHERE s.answer_id <> b.best_answer_id GROUP BY s.question_id
)
SELECT b.question_id, best_answer_id, best_score, runner_up_score,
       best_score - runner_up_score AS margin, answer_count
FROM best b LEFT JOIN others o ON b.question_id = o.question_id
"""

CLOSED_SHARE_BY_YEAR_SQL = f"""
WITH {CLEANED_POSTS_SQL}
SELECT CAST(year(creation_date) AS INTEGER) AS year, count(*) AS questions,
       count(*) FILTER (WHERE closed_date IS NOT NULL) AS closed,
       count(*) FILTER (WHERE closed_date IS NOT NULL) / count(*) AS closed_share
FROM questions GROUP BY 1
"""

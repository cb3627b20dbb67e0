"""Inputs every dataset job starts from: raw tables read from a data folder and
cleaned in the same lazy plan.

The SQL fragments restate the cleaning rules for DuckDB over tables with the raw
names (``raw_questions``, ``raw_answers``, ``language_terms``,
``report_periods``); the DuckDB statements kept beside the jobs build on them.
"""

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators.cleaning import clean_answers, clean_questions
from forumlens.operators.scores import score_ledger
from forumlens.operators.text import load_vocabulary
from forumlens.sources.raw import read_raw


def raw_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw questions of a data folder, as exported."""
    return read_raw(spark, data_dir, "raw_questions")


def raw_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw answers of a data folder, as exported."""
    return read_raw(spark, data_dir, "raw_answers")


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned questions of a data folder."""
    return clean_questions(raw_questions(spark, data_dir))


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned answers of a data folder."""
    return clean_answers(raw_answers(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> list[str]:
    """The language terms of a data folder, in vocabulary order."""
    return load_vocabulary(read_raw(spark, data_dir, "language_terms"))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score ledger of a data folder."""
    return score_ledger(questions(spark, data_dir), answers(spark, data_dir))


def owner_sql(col: str) -> str:
    """DuckDB expression typing a raw owner field."""
    return (
        f"CASE WHEN regexp_matches({col}, '^\\s*[+-]?[0-9]+\\s*$') "
        f"THEN TRY_CAST(trim({col}, E' \\t\\n\\r\\f') AS BIGINT) END"
    )


def date_sql(col: str) -> str:
    """DuckDB expression typing a raw date field."""
    run = f"regexp_extract({col}, '([0-9-]+)T', 1)"
    return f"CASE WHEN regexp_full_match({run}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({run} AS DATE) END"


# Cleaned questions and answers, as CTEs for DuckDB.
CLEANED_POSTS_SQL = f"""
questions AS (
  SELECT Id AS question_id, {owner_sql('OwnerUserId')} AS user_id,
         {date_sql('CreationDate')} AS creation_date, {date_sql('ClosedDate')} AS closed_date,
         Score AS score, Title AS title, Body AS body
  FROM raw_questions
),
answers AS (
  SELECT Id AS answer_id, ParentId AS question_id, {owner_sql('OwnerUserId')} AS user_id,
         {date_sql('CreationDate')} AS creation_date, Score AS score, Body AS body
  FROM raw_answers
)"""

# The score ledger over the cleaned posts, as a CTE after CLEANED_POSTS_SQL.
LEDGER_SQL = """
ledger AS (
  SELECT user_id, creation_date, score, 'answer' AS post_type, answer_id AS post_id
  FROM answers WHERE user_id IS NOT NULL
  UNION ALL
  SELECT user_id, creation_date, score, 'question' AS post_type, question_id AS post_id
  FROM questions WHERE user_id IS NOT NULL
)"""

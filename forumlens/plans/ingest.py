"""Ingest jobs: store cleaned tables, audit raw posts, bucketed storage.

Stored tables go under the session's shared folder (``spark.checkpoint.dir``)
and are named in the catalog after the table and the data folder they come
from; a rerun over the same data re-points the names to its own rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import cleaning as ops
from forumlens.operators.threads import well_answered_questions
from forumlens.plans.inputs import (
    CLEANED_POSTS_SQL,
    answers,
    date_sql,
    owner_sql,
    questions,
    raw_answers,
    raw_questions,
)
from forumlens.session import dataset_key, shared_path
from forumlens.sources.raw import read_csv_export, table_path
from forumlens.sources.tables import read_catalog_table, save_bucketed, store_table

BUCKETS = 16


def stored_table_name(data_dir: str, name: str) -> str:
    """Catalog name of table ``name`` stored from ``data_dir``."""
    return f"{name}_{dataset_key(data_dir)}"


def stored_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder under which the runs of a stored table are written."""
    return shared_path(spark, "tables", dataset_key(data_dir), name)


def _store(spark: SparkSession, df: DataFrame, data_dir: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    return store_table(
        df, stored_table_name(data_dir, name), stored_table_location(spark, data_dir, name), partition_by=partition_by
    )


def import_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports of a data folder into the stored collections, as they are.

    Questions and answers each become a stored table, which a later load
    replaces. Returns the rows of both with their ``post_type``; columns that only the
    other kind has are NULL.
    """
    loaded = []
    for kind in ("question", "answer"):
        rows = read_csv_export(spark, table_path(data_dir, f"raw_{kind}s", "csv"), f"raw_{kind}s")
        loaded.append(_store(spark, rows, data_dir, f"imported_{kind}s").withColumn("post_type", F.lit(kind)))
    return loaded[0].unionByName(loaded[1], allowMissingColumns=True).select(
        "post_type", "Id", "OwnerUserId", "CreationDate", "ClosedDate", "ParentId", "Score", "Title", "Body"
    )


def ingest_questions(spark: SparkSession, data_dir: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Clean the raw questions and store them as the questions table.

    A rerun replaces the table's rows; returns the stored rows, read back from
    the columnar table. ``partition_by=["creation_date"]`` lays the table out
    by day, so date-range jobs over it read only the days they need.
    """
    return _store(spark, questions(spark, data_dir), data_dir, "questions", partition_by)


def ingest_answers(spark: SparkSession, data_dir: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Clean the raw answers and store them as the answers table.

    A rerun replaces the table's rows; ``partition_by`` works as in
    :func:`ingest_questions`.
    """
    return _store(spark, answers(spark, data_dir), data_dir, "answers", partition_by)


def posts_missing_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts whose owner field is exactly ``NA``."""
    return ops.posts_missing_owner(raw_questions(spark, data_dir), raw_answers(spark, data_dir))


def quarantine_bad_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every present-but-unusable raw field in a quarantine table.

    The table lives apart from the cleaned tables, which keep every raw row.
    """
    bad = ops.quarantine_fields(raw_questions(spark, data_dir), raw_answers(spark, data_dir))
    return _store(spark, bad, data_dir, "quarantine")


def duplicate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids delivered more than once, with whether the copies agree."""
    return ops.duplicate_post_ids(raw_questions(spark, data_dir), raw_answers(spark, data_dir))


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned answers whose question is missing."""
    return ops.orphan_answers(questions(spark, data_dir), answers(spark, data_dir))


def bucketed_well_answered(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Well-answered questions computed from tables bucketed on ``question_id``.

    Cleaned questions and answers are stored as catalog tables split into
    ``buckets`` on ``question_id`` and sorted by it (a rerun replaces them),
    then read back by name. With both sides bucketed alike, counting answers
    per question and joining the counts to the questions need no shuffle.
    """
    tables = {}
    for name, rows in (("questions_bucketed", questions(spark, data_dir)), ("answers_bucketed", answers(spark, data_dir))):
        tables[name] = stored_table_name(data_dir, name)
        save_bucketed(rows, tables[name], "question_id", buckets, stored_table_location(spark, data_dir, name))
    return well_answered_questions(
        read_catalog_table(spark, tables["questions_bucketed"]),
        read_catalog_table(spark, tables["answers_bucketed"]),
    )


INGEST_QUESTIONS_SQL = f"""
WITH {CLEANED_POSTS_SQL}
SELECT * FROM questions
"""

INGEST_ANSWERS_SQL = f"""
WITH {CLEANED_POSTS_SQL}
SELECT * FROM answers
"""

POSTS_MISSING_OWNER_SQL = """
SELECT 'question' AS post_type, Id AS post_id FROM raw_questions WHERE OwnerUserId = 'NA'
UNION ALL
SELECT 'answer' AS post_type, Id AS post_id FROM raw_answers WHERE OwnerUserId = 'NA'
"""

def _failing_sql(table: str, post_type: str, field: str, typed: str) -> str:
    return (
        f"SELECT '{post_type}' AS post_type, Id AS post_id, '{field}' AS field, {field} AS raw_value "
        f"FROM {table} WHERE {field} IS NOT NULL AND {field} <> 'NA' AND ({typed}) IS NULL"
    )


QUARANTINE_BAD_POSTS_SQL = "\nUNION ALL\n".join(
    [
        _failing_sql("raw_questions", "question", "OwnerUserId", owner_sql("OwnerUserId")),
        _failing_sql("raw_questions", "question", "CreationDate", date_sql("CreationDate")),
        _failing_sql("raw_questions", "question", "ClosedDate", date_sql("ClosedDate")),
        _failing_sql("raw_answers", "answer", "OwnerUserId", owner_sql("OwnerUserId")),
        _failing_sql("raw_answers", "answer", "CreationDate", date_sql("CreationDate")),
        "SELECT 'answer', Id, 'ParentId', NULL FROM raw_answers WHERE ParentId IS NULL",
    ]
)

DUPLICATE_POST_IDS_SQL = """
SELECT 'question' AS post_type, Id AS post_id, count(*) AS row_count,
       count(DISTINCT (Id, OwnerUserId, CreationDate, ClosedDate, Score, Title, Body)) AS version_count
FROM raw_questions GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'answer', Id, count(*),
       count(DISTINCT (Id, OwnerUserId, CreationDate, ParentId, Score, Body))
FROM raw_answers GROUP BY Id HAVING count(*) > 1
"""

ORPHAN_ANSWERS_SQL = f"""
WITH {CLEANED_POSTS_SQL}
SELECT answer_id, question_id, user_id, creation_date, score FROM answers a
WHERE question_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM questions q WHERE q.question_id = a.question_id)
"""

BUCKETED_WELL_ANSWERED_SQL = f"""
WITH {CLEANED_POSTS_SQL},
counts AS (SELECT question_id, count(*) AS answer_count FROM answers GROUP BY question_id)
SELECT q.*, c.answer_count FROM questions q JOIN counts c ON q.question_id = c.question_id
WHERE c.answer_count > 5
"""

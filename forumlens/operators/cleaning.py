"""Typing raw posts and auditing what cleaning would lose.

Cleaning keeps every raw row (repeats and re-exports included); the audits
report problem rows so they can be set aside without dropping anything.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.cleaning import is_missing_marker, iso_date, lenient_id


def clean_questions(raw: DataFrame) -> DataFrame:
    """Raw questions to the cleaned layout; one output row per raw row."""
    return raw.select(
        F.col("Id").alias("question_id"),
        lenient_id("OwnerUserId").alias("user_id"),
        iso_date("CreationDate").alias("creation_date"),
        iso_date("ClosedDate").alias("closed_date"),
        F.col("Score").alias("score"),
        F.col("Title").alias("title"),
        F.col("Body").alias("body"),
    )


def clean_answers(raw: DataFrame) -> DataFrame:
    """Raw answers to the cleaned layout; one output row per raw row."""
    return raw.select(
        F.col("Id").alias("answer_id"),
        F.col("ParentId").alias("question_id"),
        lenient_id("OwnerUserId").alias("user_id"),
        iso_date("CreationDate").alias("creation_date"),
        F.col("Score").alias("score"),
        F.col("Body").alias("body"),
    )


def posts_missing_owner(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """Raw posts whose owner field is exactly the missing marker ``NA``.

    The check runs on the raw text: after typing, the marker is just NULL.
    """

    def pick(raw: DataFrame, post_type: str) -> DataFrame:
        return raw.where(is_missing_marker("OwnerUserId")).select(
            F.lit(post_type).alias("post_type"), F.col("Id").alias("post_id")
        )

    return pick(raw_questions, "question").unionByName(pick(raw_answers, "answer"))


def _failed(value, typed):
    return value.isNotNull() & ~is_missing_marker(value) & typed.isNull()


def _field_checks(raw: DataFrame, post_type: str, checks: list[tuple]) -> DataFrame:
    """One pass over ``raw``: each row carries an array of (field, raw value,
    failed) entries, exploded and kept where the check failed."""
    entries = F.array(
        *[
            F.struct(F.lit(field).alias("field"), value.cast("string").alias("raw_value"), failed.alias("failed"))
            for field, value, failed in checks
        ]
    )
    return (
        raw.select(F.col("Id").alias("post_id"), F.explode(entries).alias("check"))
        .where("check.failed")
        .select(
            F.lit(post_type).alias("post_type"),
            "post_id",
            F.col("check.field").alias("field"),
            F.col("check.raw_value").alias("raw_value"),
        )
    )


def quarantine_fields(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """One row per raw post and field that is present but unusable.

    A field fails when it is neither NULL nor the missing marker yet cleaning
    cannot type it; an answer also fails when it names no parent at all.
    Each table is scanned once; only the failing fields are reported, and
    cleaning still keeps every row.
    """
    def typed_checks(*fields):
        return [
            (name, F.col(name), _failed(F.col(name), lenient_id(name) if name == "OwnerUserId" else iso_date(name)))
            for name in fields
        ]

    question_checks = typed_checks("OwnerUserId", "CreationDate", "ClosedDate")
    answer_checks = typed_checks("OwnerUserId", "CreationDate") + [
        ("ParentId", F.lit(None).cast("string"), F.col("ParentId").isNull())
    ]
    return _field_checks(raw_questions, "question", question_checks).unionByName(
        _field_checks(raw_answers, "answer", answer_checks)
    )


def _row_fingerprint(df: DataFrame):
    # SHA-256 of the whole row as JSON (field names fixed, NULLs written out):
    # equal rows give equal digests, and the digest is what gets shuffled
    # instead of multi-kilobyte bodies.
    return F.sha2(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256
    )


def _duplicates(raw: DataFrame, post_type: str) -> DataFrame:
    return (
        raw.select("Id", _row_fingerprint(raw).alias("row_digest"))
        .groupBy("Id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("row_digest").alias("version_count"),
        )
        .where(F.col("row_count") > 1)
        .select(
            F.lit(post_type).alias("post_type"),
            F.col("Id").alias("post_id"),
            "row_count",
            "version_count",
        )
    )


def duplicate_post_ids(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """Post ids delivered more than once, with how many distinct versions came.

    ``version_count`` counts distinct whole rows (every column compared, NULLs
    equal); 1 means the copies agree.
    """
    return _duplicates(raw_questions, "question").unionByName(
        _duplicates(raw_answers, "answer")
    )


def orphan_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Cleaned answers whose question is missing (deleted, NULL or another answer's id).

    A left anti join keeps answers with a NULL parent too, since NULL never
    matches; only the question ids are read from the question side.
    """
    known = questions.select("question_id").where(F.col("question_id").isNotNull())
    return answers.join(known, "question_id", "left_anti").select(
        "answer_id", "question_id", "user_id", "creation_date", "score"
    )

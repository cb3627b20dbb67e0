"""Ingest jobs store whole cleaned tables, replace them on rerun, and keep the
quarantine apart."""

from forumlens.plans import ingest
from forumlens.plans.inputs import raw_answers, raw_questions


def test_rerun_replaces_stored_questions(spark, small):
    raw = raw_questions(spark, small).count()
    first = ingest.ingest_questions(spark, small).count()
    second = ingest.ingest_questions(spark, small).count()
    assert first == second == raw
    name = ingest.stored_table_name(small, "questions")
    assert spark.table(name).count() == raw


def test_answers_keep_every_raw_row(spark, small):
    stored = ingest.ingest_answers(spark, small)
    assert stored.count() == raw_answers(spark, small).count()
    assert stored.columns == ["answer_id", "question_id", "user_id", "creation_date", "score", "body"]


def test_quarantine_is_a_table_of_its_own(spark, small):
    bad = ingest.quarantine_bad_posts(spark, small)
    name = ingest.stored_table_name(small, "quarantine")
    assert spark.table(name).count() == bad.count() > 0
    assert ingest.stored_table_name(small, "quarantine") != ingest.stored_table_name(small, "questions")
    fields = {r.field for r in bad.select("field").distinct().collect()}
    assert fields <= {"OwnerUserId", "CreationDate", "ClosedDate", "ParentId"}


def test_partitioned_ingest_keeps_rows_and_columns(spark, small):
    by_day = ingest.ingest_questions(spark, small, partition_by=["creation_date"])
    plain = ingest.ingest_questions(spark, small)
    assert by_day.columns == plain.columns
    assert sorted(map(repr, by_day.collect())) == sorted(map(repr, plain.collect()))

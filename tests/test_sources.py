"""Readers and writers: declared schemas, CSV exports, stored and bucketed tables."""

import os

import pytest
from pyspark.sql import functions as F

from forumlens.operators.threads import well_answered_questions
from forumlens.plans.inputs import answers, questions, raw_questions
from forumlens.schemas import RAW_QUESTIONS
from forumlens.sources import (
    SchemaMismatch,
    read_catalog_table,
    read_collection,
    read_csv_export,
    read_with_schema,
    save_bucketed,
    store_table,
)


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_mismatched_file_is_rejected(spark, scratch):
    path = os.path.join(scratch, "wrong.parquet")
    spark.createDataFrame([(1, "x")], "Id string, OwnerUserId string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_with_schema(spark, path, RAW_QUESTIONS)


@pytest.mark.parametrize("second", ["Id long, Owner string", "Id string, OwnerUserId string"])
def test_every_file_is_checked_on_every_load(spark, scratch, second):
    declared = spark.createDataFrame([], "Id long, OwnerUserId string").schema
    spark.createDataFrame([(1, "x")], declared).write.mode("append").parquet(scratch)
    assert read_with_schema(spark, scratch, declared).count() == 1
    changed = spark.createDataFrame([(2, "y")], "Id long, OwnerUserId string").toDF(*[c.split()[0] for c in second.split(", ")])
    changed.withColumn("Id", F.col("Id").cast(second.split()[1].strip(","))).write.mode("append").parquet(scratch)
    with pytest.raises(SchemaMismatch):
        read_with_schema(spark, scratch, declared)


@pytest.mark.parametrize("column", RAW_QUESTIONS.names)
def test_file_that_lacks_a_column_is_rejected(spark, small, scratch, column):
    posts = raw_questions(spark, small)
    posts.repartition(2).write.mode("append").parquet(scratch)
    assert read_with_schema(spark, scratch, RAW_QUESTIONS).count() == posts.count()
    posts.limit(3).drop(column).write.mode("append").parquet(scratch)
    with pytest.raises(SchemaMismatch, match=column):
        read_with_schema(spark, scratch, RAW_QUESTIONS)


def test_csv_export_round_trip(spark, scratch):
    # Made-up posts for this test: multi-line HTML, quotes, commas, an empty
    # body, a NULL body and the literal text NA.
    rows = [
        (1, "10", "2008-08-01T00:00:00Z", "NA", 3, "Title, with comma", '<p>line one\nline "two"</p>'),
        (2, "NA", "2008-08-02T00:00:00Z", "NA", -1, None, ""),
        (3, " 7 ", "NA", "2009-01-01T00:00:00Z", 0, "t", None),
        (4, "", "", None, 5, "x", "NA"),
        (5, "\\N", "null", "\\", 5, '"', '""'),
        (6, None, None, None, 5, None, None),
    ]
    df = spark.createDataFrame(rows, RAW_QUESTIONS)
    path = os.path.join(scratch, "questions.csv")
    (
        df.write.option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    back = read_csv_export(spark, path, "raw_questions")
    _same(back, df)
    got = {r.Id: r for r in back.collect()}
    assert got[1].Body == '<p>line one\nline "two"</p>'
    assert got[4].Body == "NA"
    assert got[3].OwnerUserId == " 7 "


def test_csv_header_mismatch_is_rejected(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    spark.createDataFrame([(1, "a")], "Identifier long, Owner string").write.option("header", "true").csv(path)
    with pytest.raises(Exception):
        read_csv_export(spark, path, "raw_questions").collect()


def test_stored_table_is_replaced_not_appended(spark, small, scratch):
    location = os.path.join(scratch, "questions")
    first = store_table(questions(spark, small), "questions_store_test", location).count()
    second = store_table(questions(spark, small), "questions_store_test", location)
    assert first == second.count() == raw_questions(spark, small).count()
    # Both runs' files stay; the name reads the latest run only.
    assert len([d for d in os.listdir(location) if d.startswith("run-")]) == 2
    assert spark.table("questions_store_test").count() == first


def test_document_reader_drops_store_key(spark, small, scratch):
    raw = raw_questions(spark, small)
    folder = os.path.join(scratch, "Questions")
    raw.select(F.monotonically_increasing_id().cast("string").alias("_id"), *raw.columns).write.json(folder)
    back = read_collection(spark, "json", {"path": folder})
    assert "_id" not in back.columns
    _same(back.select(*raw.columns).withColumn("Score", F.col("Score").cast("int")), raw)


def test_bucketed_tables_read_back_whole(spark, small, scratch):
    q, a = questions(spark, small), answers(spark, small)
    save_bucketed(q, "questions_bucketed_test", "question_id", 16, os.path.join(scratch, "qb"))
    save_bucketed(a, "answers_bucketed_test", "question_id", 16, os.path.join(scratch, "ab"))
    qb = read_catalog_table(spark, "questions_bucketed_test")
    ab = read_catalog_table(spark, "answers_bucketed_test")
    _same(qb, q)
    _same(ab, a)
    _same(well_answered_questions(qb, ab), well_answered_questions(q, a))
    # A rerun replaces the stored table instead of adding to it.
    save_bucketed(q, "questions_bucketed_test", "question_id", 16, os.path.join(scratch, "qb"))
    assert read_catalog_table(spark, "questions_bucketed_test").count() == q.count()


def test_partitioned_table_prunes_by_date(spark, small, scratch):
    q = questions(spark, small)
    stored = store_table(q, "questions_by_day_test", os.path.join(scratch, "by_day"), partition_by=["creation_date"])
    assert stored.columns == q.columns
    _same(stored, q)
    one_day = stored.where(F.col("creation_date") == "2010-01-04")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(creation_date" in plan
    _same(one_day, q.where(F.col("creation_date") == "2010-01-04"))

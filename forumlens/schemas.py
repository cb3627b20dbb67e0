"""Declared schemas of the raw exports and of the cleaned tables.

Raw exports keep every field as the source wrote it (owner and dates as text);
cleaning types them once, so every later job works on the cleaned layout.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RAW_QUESTIONS = StructType(
    [
        StructField("Id", LongType()),
        StructField("OwnerUserId", StringType()),
        StructField("CreationDate", StringType()),
        StructField("ClosedDate", StringType()),
        StructField("Score", IntegerType()),
        StructField("Title", StringType()),
        StructField("Body", StringType()),
    ]
)

RAW_ANSWERS = StructType(
    [
        StructField("Id", LongType()),
        StructField("OwnerUserId", StringType()),
        StructField("CreationDate", StringType()),
        StructField("ParentId", LongType()),
        StructField("Score", IntegerType()),
        StructField("Body", StringType()),
    ]
)

LANGUAGE_TERMS = StructType(
    [
        StructField("term_pos", IntegerType()),
        StructField("term", StringType()),
    ]
)

REPORT_PERIODS = StructType(
    [
        StructField("period_id", LongType()),
        StructField("period_name", StringType()),
        StructField("start_text", StringType()),
        StructField("end_text", StringType()),
    ]
)

QUESTIONS = StructType(
    [
        StructField("question_id", LongType()),
        StructField("user_id", LongType()),
        StructField("creation_date", DateType()),
        StructField("closed_date", DateType()),
        StructField("score", IntegerType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
    ]
)

ANSWERS = StructType(
    [
        StructField("answer_id", LongType()),
        StructField("question_id", LongType()),
        StructField("user_id", LongType()),
        StructField("creation_date", DateType()),
        StructField("score", IntegerType()),
        StructField("body", StringType()),
    ]
)

LEDGER = StructType(
    [
        StructField("user_id", LongType()),
        StructField("creation_date", DateType()),
        StructField("score", IntegerType()),
        StructField("post_type", StringType()),
        StructField("post_id", LongType()),
    ]
)

KEYWORD_TAGS = StructType(
    [
        StructField("question_id", LongType()),
        StructField("keywords", ArrayType(StringType())),
    ]
)

PERIOD_BOUNDS = StructType(
    [
        StructField("period_id", LongType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("valid", BooleanType()),
    ]
)

RAW_SCHEMAS = {
    "raw_questions": RAW_QUESTIONS,
    "raw_answers": RAW_ANSWERS,
    "language_terms": LANGUAGE_TERMS,
    "report_periods": REPORT_PERIODS,
}

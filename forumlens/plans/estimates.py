"""Dataset jobs that estimate counts with mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import sketches as ops
from forumlens.operators.text import question_links
from forumlens.plans.inputs import answers, ledger, questions


def approx_distinct_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct answerers per answered question."""
    return ops.approx_distinct_answerers(questions(spark, data_dir), answers(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct posting users per day."""
    return ops.approx_daily_active_users(ledger(spark, data_dir))


def answer_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of answers per answered question."""
    return ops.answer_count_quantiles(answers(spark, data_dir))


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily linked domains with link counts estimated in bounded memory."""
    links = question_links(questions(spark, data_dir)).where(F.col("domain") != "")
    return ops.approx_top_domains(links.select("domain"))

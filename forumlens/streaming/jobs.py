"""Continuous versions of the batch jobs, on Structured Streaming.

Every job keeps its progress and state in a checkpoint folder and writes to
exactly-once sinks: cleaned rows go to a Parquet file sink (its commit log
skips files of a replayed batch), and updated aggregates go to the batch-id
partitioned change log of :mod:`forumlens.streaming.changelog`. Stopping a
job at any point and starting it again with the same folders therefore
neither loses nor double-counts rows. Nothing is dropped for lateness: the
jobs key state by post and user, not by event time.

Each ``start_*`` function starts the streaming queries and returns them; by
default they process what is available and stop (``Trigger()``), otherwise
they keep running on an interval (``Trigger(available_now=False)``). Each
``*_view`` function reads the current result from the sinks as a batch
DataFrame.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from forumlens.operators.cleaning import clean_answers, clean_questions
from forumlens.operators.ranking import top_k
from forumlens.operators.scores import score_ledger
from forumlens.operators.text import question_links
from forumlens.functions.text import mentioned_terms
from forumlens.schemas import ANSWERS, QUESTIONS
from forumlens.streaming.changelog import changelog_writer, create_changelog, current_values
from forumlens.streaming.sources import stream_table


@dataclass(frozen=True)
class StreamStore:
    """Folders of one streaming job: checkpoints and the tables it writes."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


@dataclass(frozen=True)
class Trigger:
    """How streaming queries fire: drain what is available, or run on an interval."""

    available_now: bool = True
    interval: str = "10 seconds"
    max_files_per_trigger: int | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with ``available_now`` to finish, in order,
    raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _append_rows(df: DataFrame, store: StreamStore, name: str, trigger: Trigger) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", store.table(name))
        .option("checkpointLocation", store.checkpoint(name))
    )
    return trigger.apply(writer).start()


def _update_log(df: DataFrame, store: StreamStore, name: str, trigger: Trigger) -> StreamingQuery:
    create_changelog(df.sparkSession, store.table(name), df.schema)
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(store.table(name)))
        .option("checkpointLocation", store.checkpoint(name))
    )
    return trigger.apply(writer).start()


def _read_rows(spark: SparkSession, store: StreamStore, name: str, schema: StructType) -> DataFrame:
    path = store.table(name)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        # The sink folder appears with the first committed batch.
        return spark.createDataFrame([], schema)


# Cleaned answers, appended as they arrive.

def start_ingest_answers(spark: SparkSession, answers_source: str, store: StreamStore, trigger: Trigger = Trigger()):
    raw = stream_table(spark, answers_source, "raw_answers", trigger.max_files_per_trigger)
    return [_append_rows(clean_answers(raw), store, "answers", trigger)]


def ingest_answers_view(spark: SparkSession, store: StreamStore) -> DataFrame:
    return _read_rows(spark, store, "answers", ANSWERS)


# Cleaned questions, appended as they arrive.

def start_ingest_questions(spark: SparkSession, questions_source: str, store: StreamStore, trigger: Trigger = Trigger()):
    raw = stream_table(spark, questions_source, "raw_questions", trigger.max_files_per_trigger)
    return [_append_rows(clean_questions(raw), store, "questions", trigger)]


def ingest_questions_view(spark: SparkSession, store: StreamStore) -> DataFrame:
    return _read_rows(spark, store, "questions", QUESTIONS)


# Answers per question.

_COUNTS = StructType([StructField("question_id", LongType()), StructField("answer_count", LongType())])


def start_answer_counts(spark: SparkSession, answers_source: str, store: StreamStore, trigger: Trigger = Trigger()):
    answers = clean_answers(stream_table(spark, answers_source, "raw_answers", trigger.max_files_per_trigger))
    counts = answers.groupBy("question_id").agg(F.count(F.lit(1)).alias("answer_count"))
    return [_update_log(counts, store, "answer_counts", trigger)]


def answer_counts_view(spark: SparkSession, store: StreamStore) -> DataFrame:
    return current_values(spark, store.table("answer_counts"), _COUNTS, ["question_id"], ["answer_count"])


# Language mentions.

_MENTIONS = StructType([StructField("keyword", StringType()), StructField("post_count", LongType())])


def start_language_mentions(
    spark: SparkSession, questions_source: str, vocabulary: Sequence[str], store: StreamStore, trigger: Trigger = Trigger()
):
    questions = clean_questions(stream_table(spark, questions_source, "raw_questions", trigger.max_files_per_trigger))
    mentions = questions.select(F.explode(mentioned_terms("body", vocabulary)).alias("keyword"))
    counts = mentions.groupBy("keyword").agg(F.count(F.lit(1)).alias("post_count"))
    return [_update_log(counts, store, "mentions", trigger)]


def language_mentions_view(spark: SparkSession, store: StreamStore) -> DataFrame:
    return current_values(spark, store.table("mentions"), _MENTIONS, ["keyword"], ["post_count"])


# Domain ranking.

_DOMAINS = StructType([StructField("domain", StringType()), StructField("link_count", LongType())])


def start_domain_counts(spark: SparkSession, questions_source: str, store: StreamStore, trigger: Trigger = Trigger()):
    questions = clean_questions(stream_table(spark, questions_source, "raw_questions", trigger.max_files_per_trigger))
    links = question_links(questions).where(F.col("domain") != "")
    counts = links.groupBy("domain").agg(F.count(F.lit(1)).alias("link_count"))
    return [_update_log(counts, store, "domains", trigger)]


def top_domains_view(spark: SparkSession, store: StreamStore, k: int = 20) -> DataFrame:
    counts = current_values(spark, store.table("domains"), _DOMAINS, ["domain"], ["link_count"])
    ranked = top_k(counts, [F.col("link_count").desc(), F.col("domain").asc()], k)
    return ranked.select("position", "domain", "link_count")


# Daily user scores.

_DAYS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("creation_date", QUESTIONS["creation_date"].dataType),
        StructField("day_score", LongType()),
    ]
)


def start_daily_user_scores(
    spark: SparkSession, questions_source: str, answers_source: str, store: StreamStore, trigger: Trigger = Trigger()
):
    questions = clean_questions(stream_table(spark, questions_source, "raw_questions", trigger.max_files_per_trigger))
    answers = clean_answers(stream_table(spark, answers_source, "raw_answers", trigger.max_files_per_trigger))
    days = score_ledger(questions, answers).groupBy("user_id", "creation_date").agg(
        F.sum("score").cast("long").alias("day_score")
    )
    return [_update_log(days, store, "days", trigger)]


def daily_user_scores_view(spark: SparkSession, store: StreamStore) -> DataFrame:
    days = current_values(spark, store.table("days"), _DAYS, ["user_id", "creation_date"], ["day_score"])
    through = (
        Window.partitionBy("user_id")
        .orderBy(F.col("creation_date").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.withColumn("total_score", F.sum("day_score").over(through))


# Well-answered questions: answer counts kept as state, questions appended.

def start_well_answered(
    spark: SparkSession, questions_source: str, answers_source: str, store: StreamStore, trigger: Trigger = Trigger()
):
    return [
        *start_answer_counts(spark, answers_source, store, trigger),
        *start_ingest_questions(spark, questions_source, store, trigger),
    ]


def well_answered_view(spark: SparkSession, store: StreamStore, more_than: int = 5) -> DataFrame:
    """Stored questions whose current answer count passes ``more_than``; an
    answer that arrived before its question counts all the same."""
    counts = answer_counts_view(spark, store).where(
        F.col("question_id").isNotNull() & (F.col("answer_count") > more_than)
    )
    questions = ingest_questions_view(spark, store)
    return questions.join(counts, "question_id", "inner").select(*QUESTIONS.fieldNames(), "answer_count")


# Same-day askers: both sides counted per (question, day), paired on reading.

_DAY = QUESTIONS["creation_date"].dataType
_ASKED = StructType(
    [
        StructField("question_id", LongType()),
        StructField("creation_date", _DAY),
        StructField("user_id", LongType()),
        StructField("question_rows", LongType()),
    ]
)
_ANSWERED = StructType(
    [
        StructField("question_id", LongType()),
        StructField("creation_date", _DAY),
        StructField("answer_rows", LongType()),
    ]
)


def _dated_posts(df: DataFrame) -> DataFrame:
    return df.where(F.col("question_id").isNotNull() & F.col("creation_date").isNotNull())


def start_same_day_state(
    spark: SparkSession, questions_source: str, answers_source: str, store: StreamStore, trigger: Trigger = Trigger()
):
    """Count question rows per (question, day, asker) and answer rows per
    (question, day) as either side arrives.

    These counts are all the pairing needs: the same-day pairs of a key number
    question rows times answer rows. Keeping counts instead of the rows keeps
    the state at one counter per key however many answers a thread draws,
    and an answer that arrives long before or after its question still meets
    it when the counts are read.
    """
    questions = clean_questions(stream_table(spark, questions_source, "raw_questions", trigger.max_files_per_trigger))
    answers = clean_answers(stream_table(spark, answers_source, "raw_answers", trigger.max_files_per_trigger))
    asked = _dated_posts(questions).groupBy("question_id", "creation_date", "user_id").agg(
        F.count(F.lit(1)).alias("question_rows")
    )
    answered = _dated_posts(answers).groupBy("question_id", "creation_date").agg(
        F.count(F.lit(1)).alias("answer_rows")
    )
    return [
        _update_log(asked, store, "asked_days", trigger),
        _update_log(answered, store, "answered_days", trigger),
    ]


def same_day_askers_view(spark: SparkSession, store: StreamStore, more_than: int = 5) -> DataFrame:
    """Askers whose questions drew more than ``more_than`` same-day answers."""
    asked = current_values(
        spark, store.table("asked_days"), _ASKED, ["question_id", "creation_date", "user_id"], ["question_rows"]
    )
    answered = current_values(
        spark, store.table("answered_days"), _ANSWERED, ["question_id", "creation_date"], ["answer_rows"]
    )
    pairs = asked.join(answered, ["question_id", "creation_date"], "inner")
    counts = pairs.groupBy("user_id").agg(
        F.sum(F.col("question_rows") * F.col("answer_rows")).alias("same_day_count")
    )
    return counts.where(F.col("same_day_count") > more_than)

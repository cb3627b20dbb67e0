"""Dataset jobs that run the streaming versions over a data folder's raw tables.

Each job streams the raw tables of the folder from a new checkpoint folder
under the session's shared folder, drains what is available, and returns the
current result read from its sinks. With a file arriving per micro-batch the
same code keeps the result current; see :mod:`forumlens.streaming.jobs`.
"""

from pyspark.sql import DataFrame, SparkSession

from forumlens.plans.inputs import vocabulary
from forumlens.plans.text import LANGUAGE_MENTIONS_SQL, TOP_DOMAINS_SQL
from forumlens.plans.threads import ANSWERS_PER_QUESTION_SQL, WELL_ANSWERED_QUESTIONS_SQL
from forumlens.plans.cohorts import SAME_DAY_ASKERS_SQL
from forumlens.plans.ingest import INGEST_ANSWERS_SQL, INGEST_QUESTIONS_SQL
from forumlens.plans.scores import DAILY_USER_SCORES_SQL
from forumlens.session import fresh_path
from forumlens.sources.raw import table_path
from forumlens.streaming import jobs


def _store(spark: SparkSession, name: str) -> jobs.StreamStore:
    return jobs.StreamStore(fresh_path(spark, "streams", name))


def streaming_ingest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned answers appended by a stream over the raw answers."""
    store = _store(spark, "ingest_answers")
    jobs.await_all(jobs.start_ingest_answers(spark, table_path(data_dir, "raw_answers"), store))
    return jobs.ingest_answers_view(spark, store)


def streaming_ingest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned questions appended by a stream over the raw questions."""
    store = _store(spark, "ingest_questions")
    jobs.await_all(jobs.start_ingest_questions(spark, table_path(data_dir, "raw_questions"), store))
    return jobs.ingest_questions_view(spark, store)


def streaming_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per question, kept current by a stream over the raw answers."""
    store = _store(spark, "answer_counts")
    jobs.await_all(jobs.start_answer_counts(spark, table_path(data_dir, "raw_answers"), store))
    return jobs.answer_counts_view(spark, store)


def streaming_language_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language mention counts, kept current by a stream over the raw questions."""
    store = _store(spark, "language_mentions")
    terms = vocabulary(spark, data_dir)
    jobs.await_all(jobs.start_language_mentions(spark, table_path(data_dir, "raw_questions"), terms, store))
    return jobs.language_mentions_view(spark, store)


def streaming_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain ranking, kept current by a stream over the raw questions."""
    store = _store(spark, "top_domains")
    jobs.await_all(jobs.start_domain_counts(spark, table_path(data_dir, "raw_questions"), store))
    return jobs.top_domains_view(spark, store)


def streaming_daily_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily user scores and running totals, kept current by streams over both tables."""
    store = _store(spark, "daily_user_scores")
    jobs.await_all(
        jobs.start_daily_user_scores(
            spark, table_path(data_dir, "raw_questions"), table_path(data_dir, "raw_answers"), store
        )
    )
    return jobs.daily_user_scores_view(spark, store)


def streaming_well_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-answered questions, kept current by streams over both tables."""
    store = _store(spark, "well_answered")
    jobs.await_all(
        jobs.start_well_answered(
            spark, table_path(data_dir, "raw_questions"), table_path(data_dir, "raw_answers"), store
        )
    )
    return jobs.well_answered_view(spark, store)


def streaming_same_day_askers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Askers with many same-day answers, from per-day question and answer
    counts kept current by streams over both tables."""
    store = _store(spark, "same_day_askers")
    jobs.await_all(
        jobs.start_same_day_state(
            spark, table_path(data_dir, "raw_questions"), table_path(data_dir, "raw_answers"), store
        )
    )
    return jobs.same_day_askers_view(spark, store)


# Once every row has arrived, each stream's result equals its batch job.
STREAMING_INGEST_ANSWERS_SQL = INGEST_ANSWERS_SQL
STREAMING_INGEST_QUESTIONS_SQL = INGEST_QUESTIONS_SQL
STREAMING_ANSWER_COUNTS_SQL = ANSWERS_PER_QUESTION_SQL
STREAMING_LANGUAGE_MENTIONS_SQL = LANGUAGE_MENTIONS_SQL
STREAMING_TOP_DOMAINS_SQL = TOP_DOMAINS_SQL
STREAMING_DAILY_USER_SCORES_SQL = DAILY_USER_SCORES_SQL
STREAMING_WELL_ANSWERED_SQL = WELL_ANSWERED_QUESTIONS_SQL
STREAMING_SAME_DAY_ASKERS_SQL = SAME_DAY_ASKERS_SQL

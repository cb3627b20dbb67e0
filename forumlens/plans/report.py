"""The whole behaviour analysis of a forum export, as one batch job.

Raw posts are cleaned once and stored as columnar tables; every analysis then
reads those tables (pruned to the columns it needs) instead of re-parsing the
raw text. The sections are gathered into one long table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import cohorts, scores, text, threads
from forumlens.operators.ranking import top_k
from forumlens.plans.ingest import ingest_answers, ingest_questions
from forumlens.plans.inputs import vocabulary
from forumlens.session import cut_lineage

REPORT_COLUMNS = ["section", "position", "item", "value"]


def _section(name: str, df: DataFrame, item, value, position="position") -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.col(position).cast("int").alias("position"),
        F.coalesce(item.cast("string"), F.lit("NULL")).alias("item"),
        value.cast("long").alias("value"),
    )


def behavior_sections(questions: DataFrame, answers: DataFrame, terms: list[str]) -> dict[str, DataFrame]:
    """Each analysis of the report over cleaned questions and answers.

    Results that several sections share (well-answered questions without
    their bodies, prolific answerers, same-day askers) are computed once and
    kept as checkpoints, so their joins and aggregations run a single time.
    """
    ledger = scores.score_ledger(questions, answers)
    well = cut_lineage(threads.well_answered_questions(questions, answers).drop("body"))
    prolific = cut_lineage(cohorts.prolific_answerers(cohorts.answerer_stats(questions, answers)))
    askers = cut_lineage(cohorts.same_day_askers(cohorts.same_day_counts(questions, answers)))
    mentions = text.language_mentions(questions, terms)
    ranked_mentions = top_k(mentions, [F.col("post_count").desc(), F.col("keyword").asc()], max(len(terms), 1))
    return {
        "language_mentions": _section("language_mentions", ranked_mentions, F.col("keyword"), F.col("post_count")),
        "top_domains": _section(
            "top_domains", text.top_domains(text.question_links(questions)), F.col("domain"), F.col("link_count")
        ),
        "running_user_scores": _section(
            "running_user_scores",
            top_k(
                scores.running_user_scores(ledger),
                [
                    F.col("user_id").asc(),
                    F.col("creation_date").asc_nulls_first(),
                    F.col("post_type").asc(),
                    F.col("post_id").asc(),
                    F.col("score").asc(),
                    F.col("total_score").asc(),
                ],
                20,
            ),
            F.col("user_id"),
            F.col("total_score"),
        ),
        "user_scores_in_range": _section(
            "user_scores_in_range",
            top_k(scores.user_scores_in_range(ledger), [F.col("user_id").asc()], 20),
            F.col("user_id"),
            F.col("total_score"),
        ),
        "well_answered_total": _section(
            "well_answered_total",
            threads.well_answered_total(well).withColumn("position", F.lit(1)),
            F.lit("questions"),
            F.col("question_count"),
        ),
        "most_answered_questions": _section(
            "most_answered_questions", threads.most_answered_questions(well), F.col("question_id"), F.col("answer_count")
        ),
        "least_answered_questions": _section(
            "least_answered_questions", threads.least_answered_questions(well), F.col("question_id"), F.col("answer_count")
        ),
        "answerers_by_count": _section(
            "answerers_by_count", cohorts.answerers_by_count(prolific), F.col("user_id"), F.col("answer_count")
        ),
        "answerers_by_score": _section(
            "answerers_by_score", cohorts.answerers_by_score(prolific), F.col("user_id"), F.col("total_score")
        ),
        "askers_by_same_day": _section(
            "askers_by_same_day", cohorts.askers_by_same_day(askers), F.col("user_id"), F.col("same_day_count")
        ),
        "active_users": _section(
            "active_users",
            cohorts.active_users_first(cohorts.active_users(prolific, askers)),
            F.col("user_id"),
            F.lit(None),
        ),
    }


def forum_behavior_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw posts once, then run every analysis of the report.

    Rows are (section, position, item, value): language mentions, the top
    domains, the first running user scores, in-range user scores, the
    well-answered total with the most and least answered questions, prolific
    answerers, same-day askers and the first active users.
    """
    questions = ingest_questions(spark, data_dir)
    answers = ingest_answers(spark, data_dir)
    sections = list(behavior_sections(questions, answers, vocabulary(spark, data_dir)).values())
    report = sections[0]
    for part in sections[1:]:
        report = report.unionByName(part)
    return report

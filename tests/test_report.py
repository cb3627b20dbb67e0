"""The behaviour report gathers every analysis section from one cleaning pass."""

from pyspark.sql import functions as F

from forumlens.plans import report, threads


def test_report_sections(spark, small):
    rows = report.forum_behavior_report(spark, small)
    assert rows.columns == report.REPORT_COLUMNS
    sections = {r.section for r in rows.select("section").distinct().collect()}
    assert sections == {
        "language_mentions", "top_domains", "running_user_scores", "user_scores_in_range", "well_answered_total",
        "most_answered_questions", "least_answered_questions", "answerers_by_count",
        "answerers_by_score", "askers_by_same_day", "active_users",
    }
    total = rows.where(F.col("section") == "well_answered_total").first().value
    assert total == threads.well_answered_total(spark, small).first().question_count

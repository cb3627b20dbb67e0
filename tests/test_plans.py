"""Physical plans and invariants: no Python in native jobs, no needless reads
or shuffles, and results that do not depend on partitioning."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from forumlens.operators import scores, text
from forumlens.operators.ranking import top_k
from forumlens.plans import cohorts, ingest, inputs, scores as score_jobs, text as text_jobs, threads


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


NATIVE_JOBS = [
    text_jobs.keyword_tags,
    text_jobs.language_mentions,
    text_jobs.keyword_pairs,
    text_jobs.question_links,
    text_jobs.top_domains,
    text_jobs.top_domains_lenient,
    score_jobs.running_user_scores,
    score_jobs.period_user_scores,
    threads.well_answered_questions,
    cohorts.answerer_stats,
    cohorts.same_day_counts,
    cohorts.user_activity_summary,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small, job):
    plan = plan_of(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


BODY_FREE_JOBS = [
    score_jobs.running_user_scores,
    score_jobs.daily_user_scores,
    score_jobs.user_scores_in_range,
    cohorts.answerer_stats,
    cohorts.same_day_counts,
    cohorts.active_users,
    cohorts.user_activity_summary,
    threads.same_day_answers,
]


@pytest.mark.parametrize("job", BODY_FREE_JOBS, ids=lambda j: j.__name__)
def test_bodies_are_never_read(spark, small, job):
    plan = plan_of(job(spark, small))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas
    assert all("Body" not in line for line in read_schemas)


def test_bucketed_join_needs_no_shuffle(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(ingest.bucketed_well_answered(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_mentions_are_summed_before_the_shuffle(spark, small):
    plan = plan_of(text_jobs.language_mentions(spark, small))
    before_shuffle = plan.split("Exchange hashpartitioning(keyword")[1]
    assert "partial_count" in before_shuffle
    assert "Exchange" not in before_shuffle


def test_running_totals_ignore_partitioning(spark, small):
    ledger = inputs.ledger(spark, small)
    one = scores.running_user_scores(ledger).collect()
    other = scores.running_user_scores(ledger.repartition(3, "post_id")).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, other))


def test_last_running_total_is_user_total(spark, small):
    ledger = inputs.ledger(spark, small)
    running = scores.running_user_scores(ledger)
    last = running.groupBy("user_id").agg(F.max("total_score").alias("m"), F.max_by("total_score", F.struct(
        F.col("creation_date").isNotNull(), "creation_date", "post_type", "post_id", "score", "total_score"
    )).alias("last"))
    totals = {r.user_id: r.total_score for r in scores.user_score_totals(ledger).collect()}
    daily = scores.daily_user_scores(ledger)
    daily_last = {
        r.user_id: r.last
        for r in daily.groupBy("user_id").agg(
            F.max_by("total_score", F.struct(F.col("creation_date").isNotNull(), "creation_date")).alias("last")
        ).collect()
    }
    for r in last.collect():
        assert r["last"] == totals[r.user_id] == daily_last[r.user_id]


def test_period_matching_default_range_equals_range_scores(spark, small):
    periods = score_jobs.period_user_scores(spark, small)
    bounds = score_jobs.period_bounds(spark, small)
    default = bounds.where((F.col("start_date") == "2008-01-01") & (F.col("end_date") == "2009-01-01"))
    ids = [r.period_id for r in default.collect()]
    assert ids
    got = {(r.user_id, r.total_score) for r in periods.where(F.col("period_id") == ids[0]).collect()}
    want = {(r.user_id, r.total_score) for r in score_jobs.user_scores_in_range(spark, small).collect()}
    assert got == want


def test_mention_laws(spark, small):
    mentions = {r.keyword: r.post_count for r in text_jobs.language_mentions(spark, small).collect()}
    tags = text_jobs.keyword_tags(spark, small).select(F.sum(F.size("keywords"))).first()[0]
    assert sum(mentions.values()) == tags
    by_year = text_jobs.language_mentions_by_year(spark, small).groupBy("keyword").agg(F.sum("post_count"))
    assert {r[0]: r[1] for r in by_year.collect()} == mentions


def test_answer_counts_cover_every_answer(spark, small):
    counts = threads.answers_per_question(spark, small).agg(F.sum("answer_count")).first()[0]
    assert counts == inputs.answers(spark, small).count()


@pytest.mark.parametrize("size", [0, 1000])
def test_vocabulary_of_any_size(spark, size):
    terms = spark.createDataFrame([(i, f"t{i}.") for i in range(size)], "term_pos int, term string")
    vocabulary = text.load_vocabulary(terms)
    assert len(vocabulary) == size
    asked = spark.createDataFrame([(1, 7, "t3. t999. t5.")], "question_id long, user_id long, body string")
    pairs = text.keyword_pairs(asked, vocabulary).collect()
    expected = [("t3.", "t5."), ("t3.", "t999."), ("t5.", "t999.")] if size else []
    assert sorted((r.keyword_a, r.keyword_b) for r in pairs) == expected
    assert text.user_language_profile(asked, vocabulary).count() == len(expected)


def test_replaced_vocabulary_counts_at_once(spark, scratch):
    def save(term):
        row = spark.createDataFrame([(1, term)], "term_pos int, term string")
        row.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/language_terms.parquet")
        return inputs.vocabulary(spark, scratch)

    assert (save("Java"), save("Go")) == (["Java"], ["Go"])


def test_whole_sorted_result(spark):
    rows = spark.range(30).withColumn("n", F.col("id") % 7)
    got = top_k(rows, [F.col("n").desc(), F.col("id").asc()], None)
    assert [tuple(r) for r in got.collect()] == sorted(((i, i % 7) for i in range(30)), key=lambda r: (-r[1], r[0]))


def test_running_scores_shuffle_the_ledger_once(spark, small):
    running = score_jobs.running_user_scores(spark, small)
    running.collect()
    final = running._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Scan parquet") == 2
    assert "ReusedExchange" in final

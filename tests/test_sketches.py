"""Sketch-based estimates against exact counts computed with plain aggregations."""

import pytest
from pyspark.sql import functions as F

from forumlens.operators import sketches
from forumlens.operators.text import question_links
from forumlens.plans import estimates
from forumlens.plans.inputs import answers, ledger, questions


def _within(estimates_by_key, exact_by_key):
    assert set(estimates_by_key) == set(exact_by_key)
    close = sum(abs(estimates_by_key[k] - d) <= max(1, 0.1 * d) for k, d in exact_by_key.items())
    assert close >= 0.95 * len(exact_by_key)
    assert all(abs(estimates_by_key[k] - d) <= max(2, 0.25 * d) for k, d in exact_by_key.items())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_answerers(spark, data_root, folder):
    path = str(data_root / folder)
    q, a = questions(spark, path), answers(spark, path)
    exact = (
        a.join(q.select("question_id").distinct(), "question_id")
        .groupBy("question_id")
        .agg(F.count_distinct("user_id").alias("d"))
    )
    got = {r[0]: r[1] for r in estimates.approx_distinct_answerers(spark, path).collect()}
    _within(got, {r[0]: r[1] for r in exact.collect()})


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_daily_active_users(spark, data_root, folder):
    path = str(data_root / folder)
    exact = (
        ledger(spark, path).where(F.col("creation_date").isNotNull())
        .groupBy("creation_date").agg(F.count_distinct("user_id"))
    )
    got = {r[0]: r[1] for r in estimates.approx_daily_active_users(spark, path).collect()}
    _within(got, {r[0]: r[1] for r in exact.collect()})


def test_answer_count_quantiles(spark, small):
    counts = sorted(
        r[0] for r in answers(spark, small).where(F.col("question_id").isNotNull())
        .groupBy("question_id").count().select("count").collect()
    )
    n = len(counts)
    rows = estimates.answer_count_quantiles(spark, small).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(counts) if v == r.answer_count]
        assert ranks and min(abs(k - r.quantile * n) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_heavy_domains(spark, data_root, folder):
    path = str(data_root / folder)
    links = question_links(questions(spark, path)).where(F.col("domain") != "")
    exact = {r[0]: r[1] for r in links.groupBy("domain").count().collect()}
    total = sum(exact.values())
    got = {r.domain: r.link_count for r in estimates.approx_top_domains(spark, path).collect()}
    assert {d for d, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert not {d for d, c in exact.items() if c < 0.005 * total} & set(got)
    assert all(abs(got[d] - exact[d]) <= 0.001 * total for d in got)


def test_heavy_domains_with_tiny_summaries(spark):
    # Made-up links: one domain with 40% of the links, another with 12%, and
    # 480 rare ones; summaries of 20 counters must still find both.
    rows = [("hot.example",)] * 400 + [("warm.example",)] * 120 + [(f"d{i}.test",) for i in range(480)]
    links = spark.createDataFrame(rows, "domain string").repartition(4)
    got = {r.domain: r.link_count for r in sketches.approx_top_domains(links, 0.1, 0.05, 0.1).collect()}
    assert set(got) == {"hot.example", "warm.example"}
    assert abs(got["hot.example"] - 400) <= 100 and abs(got["warm.example"] - 120) <= 100

"""Estimates in bounded memory: distinct users, answer-count quantiles, heavy domains.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna aggregate; both merge partial sketches map-side, so a hot
question, day or user never gathers its rows in one place.

Heavy domains use Spark's frequent-items aggregate, which keeps a fixed number of
counters over all links.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.threads import answers_per_question

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_answerers(questions: DataFrame, answers: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct non-NULL answerers per answered question.

    Only questions present on both sides appear (as in the threads), found by
    a semi join on the question ids; repeated rows cannot change a distinct
    count, so they are not multiplied out.
    """
    known = questions.select("question_id").where(F.col("question_id").isNotNull())
    matched = answers.select("question_id", "user_id").join(known, "question_id", "left_semi")
    return matched.groupBy("question_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("distinct_answerers")
    )


def approx_daily_active_users(ledger: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users posting on each dated day."""
    dated = ledger.where(F.col("creation_date").isNotNull())
    return dated.groupBy("creation_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("active_users")
    )


def answer_count_quantiles(answers: DataFrame, quantiles=QUANTILES, accuracy: int = 1_000) -> DataFrame:
    """Approximate quantiles of answers per answered question.

    Each value is an actual answer count whose rank is within
    ``n / accuracy`` of ``q * n``. The per-task summaries merged in the final
    step grow with ``accuracy``, not with the data, so it stays modest.
    """
    counts = answers_per_question(answers).where(F.col("question_id").isNotNull())
    values = counts.agg(
        F.percentile_approx("answer_count", list(quantiles), accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("values"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.values").cast("long").alias("answer_count")
    )


def approx_top_domains(
    domains: DataFrame,
    support: float = 0.01,
    reject_below: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Heavily linked domains with estimated link counts.

    ``domains`` holds one row per link (column ``domain``, non-empty). Every
    domain with at least ``support * T`` links is reported, none with fewer
    than ``reject_below * T``, and each estimate is within ``error * T``.
    The summary gets half the error budget as slack, so the cut between the two
    thresholds is safe.
    """
    if not 0 < reject_below < support or error <= 0:
        raise ValueError("need 0 < reject_below < support and error > 0")
    slack = min(error, support - reject_below) / 2
    # A summary of n counters is off by less than 3 / n of all links, and at most
    # 1 / reject_below domains can have enough of them.
    counters, most = math.ceil(3 / slack), math.ceil(1 / reject_below)
    summary = domains.agg(
        F.expr(f"approx_top_k(domain, {min(most, counters)}, {counters})").alias("top"),
        F.count("domain").alias("total"),
    )
    found = summary.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * (reject_below + support) / 2)
    return found.select(F.col("item").alias("domain"), F.col("count").alias("link_count"))

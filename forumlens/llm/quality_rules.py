"""Quality rules: plain limits, then robust outliers among texts of their own kind.

Every text is described by a few statistics, transformed so that ordinary texts
scatter evenly. For each language and source, the minimum covariance determinant
gives the centre and spread of the tightest majority of texts, which junk can't
pull along. A text far from that centre, by Mahalanobis distance, is rejected.

All steps are DataFrame expressions. Groups meet only as sums and quantile
summaries, so a source with a large share of all texts is no burden on one task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.corpus import read_table
from forumlens.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5
LEAST_WORDS = 10
# Percent of words that may lie in repeated windows.
MOST_REPEATED = 20

# The statistics compared, each with a spread below which differences don't matter.
SPREADS = {"symbols": 0.08, "word_length": 0.08, "repeats": 0.05}
# Share of a group's texts that its centre and spread are estimated from, and the
# factor that makes such a covariance fit all of a normal sample in three dimensions.
CORE = 0.75
CORE_FACTOR = 1.61
# Concentration steps; the determinant falls with each and soon settles.
STEPS = 4
# Squared distance beyond which a text is an outlier: about one in a million normal ones.
CUTOFF = 30.0
# Most groups whose estimates (about 100 bytes each) are sent to every executor.
BROADCAST_GROUPS = 100_000


def _repeat_words(words: Column) -> Column:
    """Words that lie in a 5-word window which the text has at least twice."""
    seen = F.filter(
        "windows",
        lambda w, i: (w.hash == F.get("windows", i - 1).hash) | (w.hash == F.get("windows", i + 1).hash),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def cover(state: Column, at: Column) -> Column:
        end = at + WINDOW
        return F.struct(end.alias("end"), (state.n + end - F.greatest(at, state.end)).alias("n"))

    return F.aggregate(F.sort_array(F.transform(seen, lambda w: w.at)), start, cover, lambda state: state.n)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word and line statistics of whole texts; a null text has no words.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words``, and drops the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.drop("kept")
        .withColumn("words", F.array_remove(F.split(text, SPACE + "+"), ""))
        .withColumn("lines", lines)
        .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("bigint"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .drop("text", "words", "lines")
    )
    places = F.when(F.col("n_words") > WINDOW, F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW))
    hashes = F.transform(places, lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW))))
    # Most texts repeat no window, so only the others sort theirs.
    repeats = F.size(F.array_distinct("window_hashes")) < F.size("window_hashes")
    placed = F.transform("window_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return (
        counted.withColumn("window_hashes", hashes)
        .withColumn("windows", F.when(repeats, F.sort_array(placed)))
        .withColumn("n_repeat_words", F.coalesce(_repeat_words(F.col("windows")), F.lit(0)).cast("bigint"))
        .drop("hashes", "window_hashes", "windows")
    )


def _vectors(stats: DataFrame) -> DataFrame:
    """Add the transformed statistics and ``kind``, the group by language and source."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return stats.withColumns(
        {
            # Roots even out the scatter of rare counts.
            "symbols": F.sqrt(F.col("n_symbols") / words),
            # Twenty words of usual length steady the mean of short texts.
            "word_length": F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),
            "repeats": F.col("n_repeat_words") / words,
            "kind": F.to_json(F.struct("lang", "source")),
        }
    )


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row's vector from its group's estimate.

    The estimate has means ``m_x`` and covariances ``c_x_y``. Each statistic is
    compared with what the ones before it let expect, so the covariance matrix is
    eliminated column by column and needs no inverse.
    """
    cov = {(a, b): F.col(f"c_{min(i, j)}_{max(i, j)}") for i, a in enumerate(names) for j, b in enumerate(names)}
    gap = {a: F.col(a) - F.col(f"m_{i}") for i, a in enumerate(names)}
    total = F.lit(0.0)
    for i, a in enumerate(names):
        total = total + gap[a] * gap[a] / cov[a, a]
        for b in names[i + 1 :]:
            slope = cov[a, b] / cov[a, a]
            gap[b] = gap[b] - slope * gap[a]
            for c in names[i + 1 :]:
                cov[b, c] = cov[b, c] - slope * cov[a, c]
    return total


def robust_estimates(vectors: DataFrame, spreads: dict[str, float] = SPREADS, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``kind`` of vectors.

    Starts from medians and repeats concentration steps: measure all distances,
    keep the closest ``CORE`` of each group, estimate anew from those. The given
    spreads are added to the variances, so a statistic that hardly varies can't
    make every difference an outlier.
    """
    names = list(spreads)
    floor = [F.lit(s * s) for s in spreads.values()]
    medians = vectors.groupBy("kind").agg(
        *(F.percentile_approx(x, 0.5).cast("double").alias(f"m_{i}") for i, x in enumerate(names))
    )
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    estimate = medians.select("*", *((floor[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs))
    for _ in range(steps):
        estimate = cut_lineage(estimate)
        measured = vectors.join(estimate, "kind").select("kind", *names, _distance(names).alias("distance"))
        core = measured.groupBy("kind").agg(F.percentile_approx("distance", CORE, 10_000).alias("reach"))
        estimate = (
            measured.join(core, "kind")
            .where(F.col("distance") <= F.col("reach"))
            .groupBy("kind")
            .agg(
                *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)),
                *(
                    (CORE_FACTOR * F.covar_pop(names[i], names[j]) + (floor[i] if i == j else 0.0)).alias(f"c_{i}_{j}")
                    for i, j in pairs
                ),
            )
        )
    return cut_lineage(estimate)


def _base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _with_verdict(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    # One row per language and source, so nearly always few; beyond that Spark shuffles.
    if estimates.count() <= BROADCAST_GROUPS:
        estimates = F.broadcast(estimates)
    kept = ~F.col("base_failed") & (_distance(list(SPREADS)) <= CUTOFF)
    return vectors.join(estimates, "kind", "left").withColumn("kept", F.coalesce(kept, F.lit(False)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every text: its statistics, ``base_failed`` and ``kept``, without the text.

    ``docs`` has ``text``, ``lang`` and ``source``; null languages and sources form
    groups of their own. ``base_failed`` marks texts of under ``LEAST_WORDS`` words
    or with over ``MOST_REPEATED`` percent of them in repeated windows; null and
    empty texts are among these. The others are kept unless they are outliers.
    Estimates come from texts that pass the plain limits. Repeated rows are judged
    alike; columns named like an added one are replaced; an empty table stays empty.
    """
    stats = cut_lineage(text_statistics(docs).withColumn("base_failed", _base_failed()))
    vectors = _vectors(stats)
    estimates = robust_estimates(vectors.where(~F.col("base_failed")).select("kind", *SPREADS))
    return _with_verdict(vectors, estimates).select(*stats.columns, "kept")


def drop_bad_texts(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their texts and columns as they were.

    The statistics are computed once for the estimates and again for the verdicts,
    which costs less than shuffling all texts to join them with stored ones.
    """
    stats = _vectors(text_statistics(docs.select("text", "lang", "source")).withColumn("base_failed", _base_failed()))
    # Stored before it is filtered: a filter moved below would compute each statistic again and again.
    vectors = cut_lineage(stats.select("kind", "base_failed", *SPREADS))
    estimates = robust_estimates(vectors.where(~F.col("base_failed")))
    again = text_statistics(docs.select("text", "lang", "source", F.struct("*").alias("row")))
    judged = _with_verdict(_vectors(again.withColumn("base_failed", _base_failed())), estimates)
    return judged.where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on all documents."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

"""Learning from question fields: a well-answered predictor and topic clusters.

Features are built with native column expressions and Spark ML transformers,
and models train with Spark ML's distributed estimators, so the work scales
with the number of partitions rather than the driver.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import extract_links, mentioned_terms, term_flag
from forumlens.operators.threads import answers_per_question
from forumlens.session import cut_lineage

# Numeric question features, all computed from question fields alone.
QUESTION_FEATURES = [
    "score",
    "signed_log_score",
    "title_length",
    "body_length",
    "code_blocks",
    "links",
    "paragraphs",
    "is_closed",
    "has_date",
    "year",
    "month",
    "weekday",
]

def _count(body, token: str):
    return F.coalesce(F.size(F.split(body, token)) - 1, F.lit(0))


def question_features(questions: DataFrame) -> DataFrame:
    """Question rows with the numeric features the predictor learns from."""
    body = F.coalesce(F.col("body"), F.lit(""))
    lower = F.lower(body)
    return questions.select(
        "question_id",
        F.col("score").cast("double").alias("score"),
        (F.signum("score") * F.log1p(F.abs(F.col("score").cast("double")))).alias("signed_log_score"),
        F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("title_length"),
        F.log1p(F.length(body).cast("double")).alias("body_length"),
        _count(lower, "<pre").cast("double").alias("code_blocks"),
        F.size(extract_links("body", strict=False)).cast("double").alias("links"),
        _count(lower, "<p>").cast("double").alias("paragraphs"),
        F.col("closed_date").isNotNull().cast("double").alias("is_closed"),
        F.col("creation_date").isNotNull().cast("double").alias("has_date"),
        F.coalesce(F.year("creation_date"), F.lit(0)).cast("double").alias("year"),
        F.coalesce(F.month("creation_date"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.dayofweek("creation_date"), F.lit(0)).cast("double").alias("weekday"),
    )


def well_answered_predictor(
    questions: DataFrame,
    answers: DataFrame,
    more_than: int = 5,
    holdout_modulus: int = 10,
) -> DataFrame:
    """Probability that each held-out question row draws more than ``more_than`` answers.

    Rows whose ``question_id`` is a multiple of ``holdout_modulus`` are held
    out; the rest train a logistic regression on all question fields, whose
    penalty shrinks the weights of useless ones to zero.
    Answers provide the labels and nothing else. Every held-out row gets a
    prediction, repeated rows included.
    """
    counts = answers_per_question(answers).where(F.col("question_id").isNotNull())
    examples = (
        question_features(questions.where(F.col("question_id").isNotNull()))
        .join(counts, "question_id", "left")
        .withColumn("label", (F.coalesce(F.col("answer_count"), F.lit(0)) > more_than).cast("double"))
        .withColumn("held_out", F.col("question_id") % holdout_modulus == 0)
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=QUESTION_FEATURES, outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.005, elasticNetParam=1.0),
        ]
    ).fit(examples.where(~F.col("held_out")))
    scored = model.transform(examples.where(F.col("held_out")))
    return scored.select(
        "question_id", vector_to_array("probability")[1].alias("probability")
    )


def question_topic_clusters(
    questions: DataFrame,
    vocabulary: Sequence[str],
    topics: int = 8,
    hashed_words: int = 1 << 12,
    seed: int = 11,
) -> DataFrame:
    """Assign each question row a topic from the terms and words of its body.

    Bodies lose their HTML tags, are split into lower-case words (stop words
    dropped), hashed into TF-IDF vectors and joined with one indicator per
    vocabulary term; on unit-length vectors k-means groups the rows into
    ``topics`` clusters by direction (cosine similarity), not body length.
    Bodies are tokenised once; the hashed term counts are kept as a
    checkpoint that fitting and assigning read instead of re-parsing bodies.
    Returns the question id, its topic and the vocabulary terms it mentions.
    """
    text = F.regexp_replace(F.coalesce(F.col("body"), F.lit("")), "<[^>]*>", " ")
    flags = [term_flag("body", t).cast("double").alias(f"term_{i}") for i, t in enumerate(vocabulary)]
    prepared = questions.select(
        "question_id",
        text.alias("text"),
        mentioned_terms("body", vocabulary).alias("keywords"),
        *flags,
    )
    # Tokenising is the costly step, so it runs once: term counts are hashed
    # and kept as a checkpoint, and IDF, assembling and k-means read them.
    counted = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^A-Za-z0-9+#]+", minTokenLength=2),
            StopWordsRemover(inputCol="words", outputCol="content_words"),
            HashingTF(inputCol="content_words", outputCol="tf", numFeatures=hashed_words),
        ]
    ).fit(prepared)
    term_columns = [f"term_{i}" for i in range(len(vocabulary))]
    counts = cut_lineage(counted.transform(prepared).select("question_id", "keywords", "tf", *term_columns))
    weigh = Pipeline(
        stages=[
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
            VectorAssembler(inputCols=["tfidf", *term_columns], outputCol="raw_features"),
            Normalizer(inputCol="raw_features", outputCol="features", p=2.0),
        ]
    ).fit(counts)
    vectors = weigh.transform(counts).select("question_id", "keywords", "features")
    model = KMeans(featuresCol="features", predictionCol="topic", k=topics, seed=seed, maxIter=30, solver="row").fit(
        vectors
    )
    return model.transform(vectors).select("question_id", F.col("topic").cast("int").alias("topic"), "keywords")


def user_behavior_segments(questions: DataFrame, answers: DataFrame, segments: int = 5) -> DataFrame:
    """Users in groups of similar numbers of questions asked and answers given.

    Both numbers are taken as logarithms, scaled to equal spread. Users with equal
    numbers are one point with their count as its weight, so the clustering works on
    few points and equal users always share a segment.
    """
    posts = questions.select("user_id", F.lit(1).alias("asked")).union(answers.select("user_id", F.lit(0)))
    users = posts.where(F.col("user_id").isNotNull()).groupBy("user_id")
    users = users.agg(F.sum("asked").alias("questions_asked"), F.sum(1 - F.col("asked")).alias("answers_given"))
    counts = ["questions_asked", "answers_given"]
    points = cut_lineage(users.groupBy(*counts).agg(F.count(F.lit(1)).alias("users")))

    if points.count() <= segments:
        number = F.row_number().over(Window.orderBy(*counts)) - 1
        return users.join(points.withColumn("segment", number), counts).select("user_id", *counts, "segment")

    logs = [F.log1p(name) for name in counts]
    spread = users.agg(*(measure(log) for log in logs for measure in (F.avg, F.stddev_pop))).first()
    scaled = [(log - spread[2 * i]) / (spread[2 * i + 1] or 1.0) for i, log in enumerate(logs)]
    features = points.select(*counts, "users", array_to_vector(F.array(*scaled)).alias("features"))
    # The best of several starting points, as k-means can get stuck.
    models = [
        KMeans(k=segments, seed=seed, maxIter=50, weightCol="users", predictionCol="segment").fit(features)
        for seed in range(3)
    ]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return users.join(best.transform(features).select(*counts, "segment"), counts).select("user_id", *counts, "segment")

"""Suggesting users who are likely to answer a question.

A user is described by the title words of the questions they answered. The score of a
user for a question is the logarithm of how many answers they gave, plus that of how
much likelier each title word is in their questions than in all, smoothed by a number
of average words (Dirichlet smoothing, as in the language models of text retrieval).

Only the leading users of each word are kept, and words that many questions share say
nothing of their topic and are left out. So a question meets a bounded number of users,
and no word or user gathers many rows in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import cut_lineage

# Average words added to those of each user; users with few answers stay close to average.
SMOOTHING = 1000
# Users kept for each word.
LEADERS = 20
# The largest share of all questions that a telling word is in.
COMMON_SHARE = 0.1


def title_words(title: str = "title") -> Column:
    """The distinct words of a title, lower-cased; none for a null title."""
    words = F.regexp_extract_all(F.lower(F.coalesce(title, F.lit(""))), F.lit(r"([\p{L}\p{N}#+]+)"), 1)
    return F.array_distinct(words)


def question_topics(questions: DataFrame) -> DataFrame:
    """One row per question id: the title words and the askers of all its rows."""
    return questions.groupBy("question_id").agg(
        F.array_distinct(F.flatten(F.collect_set(title_words()))).alias("words"),
        F.collect_set("user_id").alias("askers"),
    )


def word_leaders(topics: DataFrame, given: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """The users most likely to answer questions with a word: ``word`` and ``leaders``.

    ``given`` has the ``answers`` of each ``question_id`` and ``user_id``, and their total
    ``given`` by the user.
    """
    total = F.count(F.lit(1)).alias("questions")
    words = topics.select(F.explode("words").alias("word")).groupBy("word").agg(total)
    common = COMMON_SHARE * topics.count()
    telling = words.where(F.col("questions") <= common).select("word")
    used = given.join(topics, "question_id").select("user_id", "given", "answers", F.explode("words").alias("word"))
    used = used.join(telling, "word").groupBy("word", "user_id", "given").agg(F.sum("answers").alias("n"))
    used = cut_lineage(used)
    of_word = used.groupBy("word").agg(F.sum("n").alias("of_word"))
    of_user = used.groupBy("user_id").agg(F.sum("n").alias("of_user"))
    everything = used.agg(F.sum("n")).first()[0] or 1

    average = smoothing * F.col("of_word") / everything
    gain = F.log((F.col("n") + average) / (F.col("of_user") + smoothing) * smoothing / average)
    scored = used.join(of_word, "word").join(of_user, "user_id").select("word", "user_id", "given", gain.alias("gain"))
    order = Window.partitionBy("word").orderBy(F.desc(F.log("given") + F.col("gain")), "user_id")
    leading = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEADERS)
    return leading.groupBy("word").agg(F.collect_list(F.struct("user_id", "given", "gain")).alias("leaders"))


def suggest_answerers(
    questions: DataFrame, answers: DataFrame, k: int = 10, hidden: int = 10, smoothing: float = SMOOTHING
) -> DataFrame:
    """The ``k`` users most likely to answer each question that waits for an answer.

    Questions whose id is divisible by ``hidden`` are treated as waiting too, and
    nothing is learned from their answers, so that suggestions can be compared with who
    answered. Users are not suggested for their own questions. A question gets fewer
    than ``k`` only if fewer users have answered others.
    """
    topics = cut_lineage(question_topics(questions))
    given = answers.groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("answers"))
    known = given.where(F.col("user_id").isNotNull() & (F.pmod("question_id", F.lit(hidden)) != 0))
    known = cut_lineage(known.join(topics.select("question_id"), "question_id", "left_semi"))
    users = known.groupBy("user_id").agg(F.sum("answers").alias("given"))

    answered = answers.where(F.pmod("question_id", F.lit(hidden)) != 0).select("question_id")
    waiting = topics.join(answered, "question_id", "left_anti")
    # The busiest users fill the lists: k, and as many more as one question has askers.
    most = k + (topics.agg(F.max(F.size("askers"))).first()[0] or 0)
    busiest = users.orderBy(F.desc("given"), "user_id").limit(most).collect()
    names = ["user_id", "given", "gain"]
    fill = F.array(*(F.struct(*(F.lit(v).alias(name) for v, name in zip((*user, 0.0), names))) for user in busiest))

    by_word = waiting.select("question_id", F.explode("words").alias("word"))
    leaders = word_leaders(topics, known.join(users, "user_id"), smoothing)
    by_word = by_word.join(leaders, "word").select("question_id", "leaders")
    if busiest:
        by_word = by_word.unionByName(waiting.select("question_id", fill.alias("leaders")))
    scored = by_word.select("question_id", F.inline("leaders")).groupBy("question_id", "user_id")
    scored = scored.agg((F.log(F.max("given")) + F.sum("gain")).alias("score"))
    others = scored.join(waiting.select("question_id", "askers"), "question_id")
    others = others.where(~F.array_contains("askers", F.col("user_id")))
    order = Window.partitionBy("question_id").orderBy(F.desc("score"), "user_id")
    ranked = others.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("question_id", "position", "user_id")

"""Questions related by their wording, as a forum shows beside a question.

Two questions are alike if they share much of their phrases, pairs of adjacent words,
and a phrase counts for more the fewer questions have it. Comparing all questions is out
of the question at scale, so an index lists for each phrase the questions that it says
most about: those with little else in them. A question looks up its rarest phrases
there, and only the most promising questions it meets are compared phrase by phrase.
Every list has a bounded length, so no phrase gathers many pairs.

Questions are dealt into blocks. What the questions of a block look up is sent there
once for all of them, so that neither phrases nor pairs of questions travel one by one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import fresh_path

# Phrases that a question looks up, and questions listed for each.
LOOKED_UP = 100
LISTED = 20
# Questions compared in full for each that is returned.
CANDIDATES = 2
# Questions in a block at most, about, and the least number of blocks.
IN_BLOCK = 50_000
BLOCKS = 8
# Removes shuffle files as soon as the query that wrote them is done.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def html_words(text: str) -> Column:
    """The words of an HTML text in order, lower-cased, with spaces between."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), "<[^>]*>", " ")
    found = F.regexp_extract_all(plain, F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.lower(F.array_join(found, " "))


def phrases(text: Column) -> Column:
    """The pairs of adjacent words as 64-bit digests."""
    words = F.split(text, " ")
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.xxhash64(a, b))


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, kept compressed in the shared folder; what was shuffled for them is let go."""
    spark = rows.sparkSession
    path = fresh_path(spark, "related")
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


def _lists(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list starts, with the end of the last."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(), _ends(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))


def _ends(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths)].astype(np.int32)


def weighted_phrases(questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The phrases of each question that others have too, and the weights of those in each block.

    First ``block``, ``question_id``, the numbers of its ``phrases`` and ``total``, the weight
    of all its phrases; then ``block``, ``phrase`` and ``weight``.
    A phrase in n of N questions weighs ln(N/n). Repeated rows of a question count once.
    """
    questions = questions.where("question_id IS NOT NULL")
    everything = questions.select("question_id").distinct().count()
    blocks = max(BLOCKS, -(-everything // IN_BLOCK))
    block = F.pmod(F.xxhash64("question_id"), F.lit(blocks)).cast("int")
    rows = questions.select(block.alias("block"), "question_id", F.array(html_words("title"), html_words("body")).alias("row"))
    texts = _stored(
        rows.repartition("block").groupBy("block", "question_id").agg(F.array_distinct(F.flatten(F.collect_set("row"))).alias("texts"))
    )
    held = F.array_distinct(F.flatten(F.transform("texts", phrases))).alias("held")

    by_block = texts.select("block", F.explode(held).alias("digest")).groupBy("digest", "block").agg(F.count(F.lit(1)).alias("n"))
    counts = by_block.repartition(blocks, "digest").groupBy("digest").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks"))
    # Numbers that fit 32 bits: the place within its part, times the number of parts, plus the part.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    number = (place * blocks + F.spark_partition_id()).cast("int")
    weight = F.log(F.lit(float(everything)) / F.col("n")).alias("weight")
    numbered = _stored(counts.where("n > 1").select("digest", weight, "blocks", number.alias("phrase")))

    def weigh(texts: pa.Table, known: pa.Table) -> pa.Table:
        digests, starts = _lists(texts["held"])
        known = known.sort_by("digest")
        digest, phrase, weight = (known[name].to_numpy() for name in ("digest", "phrase", "weight"))
        row = np.repeat(np.arange(len(texts)), np.diff(starts))
        # By falling digest, so that chance decides which of equally rare phrases come first.
        digests = digests[np.lexsort((~digests, row))]
        at = np.searchsorted(digest, digests)
        shared = at < len(digest)
        shared[shared] = digest[at[shared]] == digests[shared]
        weights = np.full(len(digests), np.log(everything))
        weights[shared] = weight[at[shared]]
        ends = _ends(np.bincount(row[shared], minlength=len(texts)))
        return pa.table({
            "block": texts["block"], "question_id": texts["question_id"],
            "phrases": pa.ListArray.from_arrays(ends, phrase[at[shared]]),
            "total": np.bincount(row, weights, len(texts)),
        })

    # Texts are dealt out before they become phrases, which take more room.
    dealt = texts.repartition("block").select("block", "question_id", held)
    needed = numbered.select(F.explode("blocks").alias("block"), "digest", "phrase", "weight")
    weighted = dealt.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        weigh, "block int, question_id bigint, phrases array<int>, total double"
    )
    return _stored(weighted), needed.drop("digest")


def _shortest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each phrase the questions with the smallest totals."""
    kept = [np.empty(0, kind) for kind in (np.int32, np.int64, np.float64)]
    for batch in batches:
        phrase, starts = _lists(batch["phrases"])
        row = np.repeat(np.arange(len(batch)), np.diff(starts))
        more = phrase, batch["question_id"].to_numpy()[row], batch["total"].to_numpy()[row]
        kept = [np.concatenate(both) for both in zip(kept, more)]
        order = np.lexsort((kept[1], kept[2], kept[0]))
        ordered = kept[0][order]
        place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        kept = [values[order[place < LISTED]] for values in kept]
    yield pa.RecordBatch.from_arrays([pa.array(values) for values in kept], ["phrase", "related_id", "other"])


def _candidates(weighted: DataFrame, needed: DataFrame, count: int) -> DataFrame:
    """The ``count`` most promising questions for each: ``block``, ``question_id`` and ``related``."""
    shortest = Window.partitionBy("phrase").orderBy("other", "related_id")
    listed = _stored(
        weighted.select("question_id", "phrases", "total")
        .mapInArrow(_shortest, "phrase int, related_id bigint, other double")
        .withColumn("place", F.row_number().over(shortest))
        .where(F.col("place") <= LISTED)
        .groupBy("phrase")
        .agg(F.collect_list("related_id").alias("related"), F.collect_list(F.col("other").cast("float")).alias("others"))
    )

    def look_up(questions: pa.Table, listed: pa.Table) -> pa.Table:
        listed = listed.sort_by("phrase")
        ids, ends = _lists(listed["related"])
        others, first = np.unique(ids, return_index=True)
        # The last place stands for none.
        totals = np.r_[_lists(listed["others"])[0][first], np.inf]
        table = np.full((len(listed), LISTED), len(others))
        row = np.repeat(np.arange(len(listed)), np.diff(ends))
        table[row, np.arange(len(ids)) - ends[row]] = np.searchsorted(others, ids)
        phrases, starts = _lists(questions["phrases"])
        places = np.searchsorted(listed["phrase"].to_numpy(), phrases)
        weights = listed["weight"].to_numpy()[places]
        own = questions["question_id"].to_numpy()
        found = []
        for number, total, start, end in zip(own, questions["total"].to_numpy(), starts, starts[1:]):
            rarest = start + np.argsort(-weights[start:end], kind="stable")[:LOOKED_UP]
            rarest = rarest[weights[rarest] > 0]
            met, at = np.unique(table[places[rarest]], return_inverse=True)
            common = np.bincount(at.ravel(), np.repeat(weights[rarest], LISTED), len(met))
            likeness = common / (total + totals[met] - common)
            met = met[np.argsort(-likeness, kind="stable")[: count + 2]]
            met = others[met[met < len(others)]]
            found.append(met[met != number][:count])
        ends = _ends([len(x) for x in found])
        related = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *found]))
        return pa.table({"block": questions["block"], "question_id": own, "related": related})

    sent = listed.join(needed, "phrase")
    return weighted.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        look_up, "block int, question_id bigint, related array<bigint>"
    )


def related_questions(questions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` questions most like each one: ``question_id``, ``position``, ``related_id``
    and ``similarity``.

    Similarities are exact; a related question may be missed if it shares only phrases
    that many questions have. A question that shares no phrase with others has no rows.
    """
    weighted, needed = weighted_phrases(questions)
    candidates = _stored(_candidates(weighted, needed, CANDIDATES * k))

    def compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        """Weight of the phrases both questions have over that of all in either."""
        texts = texts.sort_by("question_id")
        numbers, starts = _lists(texts["phrases"])
        numbers = np.unique(numbers, return_inverse=True)[1]
        # The rows without a question come last and give the weight of a phrase each.
        questions = len(texts) - texts["question_id"].null_count
        ids, totals = texts["question_id"][:questions].to_numpy(), texts["total"].to_numpy()
        held, weights = np.zeros((2, numbers.max(initial=0) + 1))
        weights[numbers[starts[questions] :]] = totals[questions:]
        related, ends = _lists(pairs["related"])
        others = np.searchsorted(ids, related)
        found = []
        for at, start, end in zip(np.searchsorted(ids, pairs["question_id"].to_numpy()), ends, ends[1:]):
            own = numbers[starts[at] : starts[at + 1]]
            held[own] = weights[own]
            common = np.array([held[numbers[starts[other] : starts[other + 1]]].sum() for other in others[start:end]])
            held[own] = 0
            likeness = common / (totals[at] + totals[others[start:end]] - common)
            best = np.lexsort((related[start:end], -likeness))[:k]
            best = best[likeness[best] > 0]
            found.append((np.full(len(best), ids[at]), np.arange(1, len(best) + 1), related[start:end][best], likeness[best]))
        columns = [np.concatenate(values) for values in zip(*found)] or [[]] * 4
        kinds = pa.int64(), pa.int32(), pa.int64(), pa.float64()
        return pa.table([pa.array(values, kind) for values, kind in zip(columns, kinds)], ["question_id", "position", "related_id", "similarity"])

    # Each block gets the questions to compare there, and the weights of its phrases.
    met = F.explode(F.concat("related", F.array("question_id"))).alias("question_id")
    wanted = candidates.select(F.col("block").alias("needed_in"), met).distinct()
    texts = wanted.join(weighted.drop("block"), "question_id").select(
        F.col("needed_in").alias("block"), "question_id", "phrases", "total"
    )
    weights = needed.select("block", F.lit(None).cast("bigint").alias("question_id"), F.array("phrase").alias("phrases"), F.col("weight").alias("total"))
    texts = texts.union(weights)
    return candidates.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(
        compare, "question_id bigint, position int, related_id bigint, similarity double"
    )

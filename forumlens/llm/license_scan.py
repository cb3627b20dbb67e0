"""License statements in texts, found by an exact set-similarity join.

Known license statements are templates. A text is seen as overlapping blocks of
words, and a block matches a template that it contains to a large enough share.
Tokens are ranked by their frequency in the whole corpus. To reach the share, a
block must hold one of a template's few rarest tokens, so only these are joined;
blocks that are too short, or whose remaining tokens can't make up the share, drop
out before the sets are compared. No matching block is missed. Licenses of similar
wording are told apart by the phrases that name them, which a block must hold whole.

Some phrases also count by themselves: then every place where a phrase's words
stand in sequence is reported.
"""

import math
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.corpus import add_from_texts, read_table
from forumlens.session import fresh_path

# Phrases whose every place is reported.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_GPL_HEADER = (
    "you can redistribute it and or modify it under the terms of the gnu general public license"
    " as published by the free software foundation either version {} of the license"
)
_LGPL_HEADER = "you can redistribute it and or modify it under the terms of the gnu {} general public license"
# Statements that licensed works carry, the license they name, and the phrases in them
# that tell it from others.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": ("mit",),
    "you may not use this file except in compliance with the apache license version 2 0": ("apache-2", "apache license"),
    "licensed under the gnu general public license version 3": ("gpl-3", "gnu general public license", "version 3"),
    "licensed under the gnu general public license version 2": ("gpl-2", "gnu general public license", "version 2"),
    _GPL_HEADER.format(3): ("gpl-3", "gnu general public license", "version 3"),
    _GPL_HEADER.format(2): ("gpl-2", "gnu general public license", "version 2"),
    "licensed under the gnu lesser general public license": ("lgpl", "lesser general public license"),
    _LGPL_HEADER.format("lesser"): ("lgpl", "lesser general public license"),
    _LGPL_HEADER.format("library"): ("lgpl", "library general public license"),
    "redistribution and use in source and binary forms with or without modification are permitted": ("bsd",),
    "subject to the terms of the mozilla public license v 2 0": ("mpl-2", "mozilla public license"),
    "licensed under a creative commons attribution sharealike international license": ("cc-by-sa", "sharealike"),
    "licensed under a creative commons attribution noncommercial international license": ("cc-by-nc", "noncommercial"),
}
# Share of a notice's tokens that a block must contain.
CONTAINMENT = 0.9
# Words of a block; the next block starts half as many words on.
BLOCK = 64

# Lower-cases ASCII letters and blanks out every ASCII character that isn't a letter or digit.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def template_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Where each text has words of ``vocabulary``, with the text dropped.

    Adds ``row`` (a number of the row), ``n_words`` and ``places``: for each such
    word its position times the size of the vocabulary plus its number there.
    """
    numbers = {word.encode(): i for i, word in enumerate(vocabulary)}

    def prepare():
        rows = count(TaskContext.get().partitionId() << 33)

        def find(texts: list[str | None]) -> tuple[list[int], list[int], list[list[int]]]:
            split = [(text or "").encode().translate(_WORD_BYTES).split() for text in texts]
            places = [
                [i * len(numbers) + n for i, n in enumerate(map(numbers.get, words)) if n is not None] for words in split
            ]
            return [next(rows) for _ in texts], list(map(len, split)), places

        return find

    return add_from_texts(docs, {"row": pa.int64(), "n_words": pa.int64(), "places": pa.list_(pa.int64())}, prepare)


def _templates(spark: SparkSession, ranks: dict[int, int], vocabulary: list[str]) -> DataFrame:
    """One row per template and prefix token.

    A prefix holds the template's rarest tokens: so many that whoever has none of
    them can't contain enough of the others.
    """
    rows = []
    phrases = {text: (label,) for text, label in PHRASES.items()}
    for texts, share, phrase in ((phrases, 1.0, True), (NOTICES, CONTAINMENT, False)):
        for text, (label, *names) in texts.items():
            words = [vocabulary.index(word) for word in text.split()]
            telling = [[vocabulary.index(word) for word in name.split()] for name in names]
            tokens = sorted({ranks[word] for word in words})
            needed = math.ceil(share * len(tokens))
            for place, token in enumerate(tokens[: len(tokens) - needed + 1]):
                rows.append((token, place, label, phrase, words, telling, tokens, needed))
    return spark.createDataFrame(
        rows,
        "token int, place int, label string, phrase boolean, words array<bigint>, telling array<array<bigint>>,"
        " tokens array<int>, needed int",
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License statements of every text; the text is dropped.

    Adds ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, else null), ``base_labels``,
    ``labels`` (also of notices) and ``score`` (the largest share of a template
    that a block contains, 0 if none matches). A null or empty text has no words
    and no labels; repeated rows each give a row; an empty table stays empty;
    columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    vocabulary = sorted({word for text in (*PHRASES, *NOTICES) for word in text.split()})
    size = len(vocabulary)
    added = ["n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    folder = fresh_path(spark, "license_words")
    template_words(docs.drop(*added), vocabulary).write.parquet(folder)
    stored = spark.read.parquet(folder)

    # The counts are as many as the vocabulary has words.
    tokens = stored.select(F.explode("places").alias("place")).select((F.col("place") % size).cast("int").alias("token"))
    counts = {row.token: row["count"] for row in tokens.groupBy("token").count().collect()}
    by_frequency = sorted(range(size), key=lambda i: (counts.get(i, 0), vocabulary[i]))
    ranks = {word: rank for rank, word in enumerate(by_frequency)}
    templates = _templates(spark, ranks, vocabulary)
    rank_of = F.array(*(F.lit(ranks[i]) for i in range(size)))
    rare = [by_frequency[row.token] for row in templates.select("token").distinct().collect()]

    matches = _matching_blocks(_blocks(stored, rare, ranks, size), templates, size)
    found = matches.groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"),
        F.collect_set("label").alias("all_labels"),
        F.max("share").alias("share"),
    )
    words = F.transform("starts", lambda s: s.word)
    base = F.array_distinct(F.transform("starts", lambda s: s.label))
    return (
        stored.drop("places")
        .join(found, "row", "left")
        .withColumns(
            {
                "n_base": F.coalesce(F.size("starts"), F.lit(0)).cast("bigint"),
                "first_word": F.array_min(words),
                "last_word": F.array_max(words),
                "base_labels": F.coalesce(F.array_join(F.array_sort(base), ","), F.lit("")),
                "labels": F.coalesce(F.array_join(F.array_sort("all_labels"), ","), F.lit("")),
                "score": F.coalesce("share", F.lit(0.0)),
            }
        )
        .drop("row", "starts", "all_labels", "share")
    )


def _blocks(stored: DataFrame, rare: list[int], ranks: dict[int, int], size: int) -> DataFrame:
    """The blocks that hold a rare token: ``inside``, the places in them, and
    ``held``, their distinct tokens from rarest to most frequent."""
    half = BLOCK // 2
    rank_of = F.array(*(F.lit(ranks[i]) for i in range(size)))

    def is_rare(place: Column) -> Column:
        return (place % size).isin(rare)

    def blocks_of(place: Column) -> Column:
        last = F.floor(place / (size * half))
        return F.array(last, F.greatest(last - 1, F.lit(0)))

    numbers = F.array_distinct(F.flatten(F.transform(F.filter("places", is_rare), blocks_of)))
    first = F.col("block") * half * size
    inside = F.filter("places", lambda place: (place >= first) & (place < first + BLOCK * size))
    held = F.transform("inside", lambda place: F.get(rank_of, (place % size).cast("int")))
    return (
        stored.where(F.exists("places", is_rare))
        .select("row", "places", F.explode(numbers).alias("block"))
        .select("row", "block", inside.alias("inside"))
        .withColumn("held", F.array_sort(F.array_distinct(held)))
    )


def _matching_blocks(blocks: DataFrame, templates: DataFrame, size: int) -> DataFrame:
    """Blocks joined with the templates they contain: ``row``, ``label``, ``share``
    and ``starts``, the places of a phrase."""
    joined = (
        blocks.select("*", F.posexplode("held").alias("held_place", "token"))
        .join(F.broadcast(templates), "token")
        .where(F.size("held") >= F.col("needed"))
        # From the first common token on, at most what is left of the shorter set is common.
        .where(F.least(F.size("tokens") - F.col("place"), F.size("held") - F.col("held_place")) >= F.col("needed"))
        .withColumn("common", F.size(F.array_intersect("held", "tokens")))
        .where("common >= needed")
    )

    def opens(start: Column, words: Column) -> Column:
        first = F.get(words, F.lit(0))
        return (start % size == first) & F.forall(
            F.transform(words, lambda word, i: start - first + word + i * size),
            lambda place: F.array_contains("inside", place),
        )

    named = F.forall("telling", lambda words: F.exists("inside", lambda place: opens(place, words)))
    places = F.transform(
        F.filter("inside", lambda place: opens(place, F.col("words"))),
        lambda place: F.struct(F.floor(place / size).alias("word"), F.col("label").alias("label")),
    )
    none = F.array().cast("array<struct<word:bigint,label:string>>")
    return (
        joined.where(named)
        .withColumn("starts", F.when(F.col("phrase"), places).otherwise(none))
        .where(~F.col("phrase") | (F.size("starts") > 0))
        .select("row", "label", "starts", (F.col("common") / F.size("tokens")).alias("share"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))

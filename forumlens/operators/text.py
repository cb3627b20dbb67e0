"""Language mentions and links in question bodies.

Each body is tested once per vocabulary term, and only the terms it mentions become
rows, which are summed up before the shuffle.
Links are extracted with one native regular expression per body.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import (
    extract_links,
    lenient_host,
    link_domain,
    mentioned_terms,
)
from forumlens.operators.ranking import top_k


def load_vocabulary(terms: DataFrame) -> list[str]:
    """The vocabulary terms in ``term_pos`` order, each once.

    The vocabulary is a short, fixed list that users write; it is read whenever a
    job asks for it, so a replaced table counts at once.
    """
    rows = terms.where(F.col("term").isNotNull()).orderBy("term_pos").select("term").collect()
    return list(dict.fromkeys(row.term for row in rows))


def keyword_tags(questions: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Each question row with the terms its body mentions, in vocabulary order."""
    return questions.select("question_id", mentioned_terms("body", vocabulary).alias("keywords"))


def _mention_counts(questions: DataFrame, vocabulary: Sequence[str], keys: Sequence[Column]) -> DataFrame:
    mentions = questions.select(*keys, F.explode(mentioned_terms("body", vocabulary)).alias("keyword"))
    return mentions.groupBy(*mentions.columns).agg(F.count(F.lit(1)).alias("post_count"))


def language_mentions(questions: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Question rows mentioning each term; terms never mentioned are omitted."""
    return _mention_counts(questions, vocabulary, [])


def language_mentions_by_year(questions: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Mentions per calendar year of question creation (NULL year for NULL dates)."""
    year = F.year("creation_date").cast("int").alias("year")
    return _mention_counts(questions, vocabulary, [year]).select("year", "keyword", "post_count")


def user_language_profile(questions: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Per asker and term, how many of the asker's question rows mention it."""
    owned = questions.where(F.col("user_id").isNotNull())
    return _mention_counts(owned, vocabulary, [F.col("user_id")]).select("user_id", "keyword", "post_count")


def keyword_pairs(questions: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Question rows mentioning both terms of each unordered pair.

    Pairs are made from the terms that a row mentions, so the work follows the
    mentions and not the size of the vocabulary.
    """
    found = questions.select(mentioned_terms("body", vocabulary).alias("terms")).where(F.size("terms") > 1)
    pairs = F.flatten(
        F.transform("terms", lambda a, i: F.transform(
            F.slice("terms", i + 2, F.size("terms")),
            lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")),
        ))
    )
    return (
        found.select(F.explode(pairs).alias("pair"))
        .groupBy("pair.keyword_a", "pair.keyword_b")
        .agg(F.count(F.lit(1)).alias("post_count"))
    )


def question_links(questions: DataFrame) -> DataFrame:
    """Every strict link of every question row, numbered in body order, with its domain."""
    exploded = questions.select(
        "question_id", F.posexplode(extract_links("body", strict=True)).alias("pos", "url")
    )
    return exploded.select(
        "question_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "url",
        link_domain("url").alias("domain"),
    )


def domain_counts(links: DataFrame) -> DataFrame:
    """Links per exact domain, the empty (unresolved) domain included."""
    return links.groupBy("domain").agg(F.count(F.lit(1)).alias("link_count"))


def _ranked_domains(domains: DataFrame, k: int) -> DataFrame:
    counts = domains.groupBy("domain").agg(F.count(F.lit(1)).alias("link_count"))
    order = [F.col("link_count").desc(), F.col("domain").asc()]
    return top_k(counts, order, k).select("position", "domain", "link_count")


def top_domains(links: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` domains with most links; unresolved links are dropped first,
    ties go to the smaller domain."""
    return _ranked_domains(links.where(F.col("domain") != "").select("domain"), k)


def lenient_links(questions: DataFrame) -> DataFrame:
    """Any double-quoted link of question bodies with its lower-cased http(s) host."""
    urls = questions.select(F.explode(extract_links("body", strict=False)).alias("url"))
    return urls.select("url", lenient_host("url").alias("domain"))


def top_domains_lenient(questions: DataFrame, k: int = 20) -> DataFrame:
    """As :func:`top_domains`, accepting any quoted link and normalising hosts."""
    hosts = lenient_links(questions).where(F.col("domain") != "").select("domain")
    return _ranked_domains(hosts, k)

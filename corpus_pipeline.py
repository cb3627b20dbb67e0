"""From raw documents to packed training sequences.

Five stages, each on all that the one before it kept: drop documents in no known
language, drop those that fail the quality rules, keep one document of each group
of near copies, mask secrets, pack what is left. Every stage is written as Parquet
and read again, so a lost executor never costs more than the stage at hand.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.corpus import read_table, tokenizer_file
from forumlens.llm.language_id import UNDETERMINED, identify_languages, labelled_sample
from forumlens.llm.near_copies import group_near_copies
from forumlens.llm.packing import pack_documents
from forumlens.llm.quality_rules import drop_bad_texts
from forumlens.llm.secret_scan import mask_secrets
from forumlens.session import fresh_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language from its text; documents without one go."""
    found = identify_languages(docs, labelled_sample(docs))
    return (
        found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*docs.columns)
    )


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_bad_texts(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, rows that repeat it included."""
    # These are never null, and equal only for rows with one id and one text.
    doc_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_key")
    text_key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    keys = ["doc_key", "text_key"]
    groups = group_near_copies(docs.select("doc_id", "text", doc_key, text_key))
    kept = groups.where("kept").select(keys).distinct()
    # The texts move once: the join leaves repeated rows in one place.
    rows = docs.select(F.struct("*").alias("row"), doc_key, text_key)
    return rows.join(kept, keys).dropDuplicates(keys).select("row.*")


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in every text."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("secrets", mask_found_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

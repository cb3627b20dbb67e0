"""Reading the questions and answers collections from a document store.

The connector is chosen by the caller through ``fmt`` and ``options`` (for a
MongoDB collection, the connector's format name with its connection URI,
database and collection options). Any reader that yields documents as rows
works the same way, which is also how the reader is exercised without a
live store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The key every stored document carries; it is not part of the post.
STORE_KEY = "_id"


def read_collection(
    spark: SparkSession,
    fmt: str,
    options: dict | None = None,
    path: str | None = None,
    schema: StructType | None = None,
    key: str = STORE_KEY,
) -> DataFrame:
    """Load one collection as a DataFrame without the store's own key.

    With ``schema`` given, only those fields are read (the store key need not be
    listed); without it the reader infers one.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path) if path is not None else reader.load()
    return df.drop(key)


def mongodb_options(uri: str, database: str, collection: str) -> dict:
    """Connector options addressing one collection of a MongoDB database."""
    return {"connection.uri": uri, "database": database, "collection": collection}


def read_forum_collections(
    spark: SparkSession,
    fmt: str,
    questions_options: dict,
    answers_options: dict,
    questions_schema: StructType | None = None,
    answers_schema: StructType | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the questions and answers collections, both without the store key."""
    questions = read_collection(spark, fmt, questions_options, schema=questions_schema)
    answers = read_collection(spark, fmt, answers_options, schema=answers_schema)
    return questions, answers

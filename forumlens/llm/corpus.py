"""The tables the corpus jobs read, and how they compute columns from whole texts."""

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StringType, StructType

from forumlens.session import fresh_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table of a data folder, through Spark's own reader."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read again.

    Later steps start from there, also when executors are lost.
    """
    path = fresh_path(rows.sparkSession, "corpus")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Spark's names for the Arrow types of columns made from texts.
SPARK_TYPES = {
    pa.int64(): LongType(),
    pa.float64(): DoubleType(),
    pa.string(): StringType(),
    pa.binary(): BinaryType(),
    pa.list_(pa.int64()): ArrayType(LongType()),
    pa.list_(pa.binary()): ArrayType(BinaryType()),
}


def add_from_texts(
    docs: DataFrame,
    fields: dict[str, pa.DataType],
    prepare: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
    rows: int = 1000,
    keep_text: bool = False,
) -> DataFrame:
    """Add columns computed from whole texts in Python, a slice of rows at a time.

    ``prepare`` runs once per task and returns a function from texts to one
    sequence of values per field. Other columns pass through as they are; the
    text itself goes unless ``keep_text``.
    """
    kept = docs.drop(*fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                made = compute(part.column("text").to_pylist())
                if not keep_text:
                    part = part.drop_columns(["text"])
                arrays = [*part.columns, *(pa.array(v, kind) for v, kind in zip(made, fields.values()))]
                yield pa.RecordBatch.from_arrays(arrays, [*part.schema.names, *fields])

    schema = StructType([f for f in kept.schema if keep_text or f.name != "text"])
    for name, kind in fields.items():
        schema.add(name, SPARK_TYPES[kind])
    return kept.mapInArrow(run, schema)

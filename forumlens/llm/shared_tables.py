"""Lookup tables that executors map into memory from their own disks.

Spark writes the table to the shared folder and hands its files to every executor,
also to those that join later. All workers of an executor map the same file, so a
table costs each worker no memory of its own.
"""

import os
import uuid
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from forumlens.session import fresh_path

# Rows of a file, which is read at once when it is mapped for the first time.
FILE_ROWS = 4_000_000


def share_table(table: DataFrame, file_rows: int = FILE_ROWS) -> list[str]:
    """Hand a table to all executors; returns the names by which tasks map its files."""
    spark = table.sparkSession
    path = fresh_path(spark, "shared_tables")
    table.write.option("maxRecordsPerFile", file_rows).parquet(path)
    files = sorted(spark.read.schema(table.schema).parquet(path).inputFiles())
    for file in files:
        spark.sparkContext.addFile(file)
    return [os.path.basename(file) for file in files]


@lru_cache(maxsize=64)
def map_table(name: str) -> pa.Table:
    """The rows of a shared file, in their order, each column in one piece."""
    source = SparkFiles.get(name)
    mapped = f"{source}.arrow"
    if not os.path.exists(mapped):
        # Workers that do this at the same time each write a file of their own.
        table = pq.read_table(source).combine_chunks()
        written = f"{mapped}.{uuid.uuid4().hex}"
        with pa.OSFile(written, "wb") as sink, pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
        os.replace(written, mapped)
    return pa.ipc.open_file(pa.memory_map(mapped)).read_all()

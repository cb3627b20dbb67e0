"""Stored tables: cleaned data written once per run and named in the catalog.

A table name always points at the rows of its latest run. Each run writes a
new folder under the table's location and re-points the name to it, so a
rerun replaces the table (readers never see old and new rows together, and
nothing is appended) without deleting any earlier files. Earlier runs' folders
stay until their owner removes them.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _run_folder(location: str) -> str:
    return f"{location.rstrip('/')}/run-{uuid.uuid4().hex}"


def _drop_name(spark: SparkSession, table: str) -> None:
    # Tables made here are external, so dropping the name keeps every file.
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def store_table(
    df: DataFrame, table: str, location: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` into a new folder under ``location`` and point ``table`` at it.

    With ``partition_by`` the rows are laid out in one folder per value of
    those columns, so filters on them read only the matching folders. Returns
    this run's stored rows, read from its own folder with the columns in
    their original order, so a later rerun never changes them.
    """
    spark = df.sparkSession
    folder = _run_folder(location)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    _drop_name(spark, table)
    spark.catalog.createTable(table, path=folder, source=fmt)
    if partition_by:
        # Register the partition folders just written with the catalog.
        spark.catalog.recoverPartitions(table)
    return spark.read.schema(df.schema).format(fmt).load(folder).select(*df.columns)


def save_bucketed(
    df: DataFrame,
    table: str,
    key: str,
    buckets: int,
    location: str,
    fmt: str = "parquet",
) -> None:
    """Store ``df`` as catalog table ``table`` split into ``buckets`` on ``key``,
    sorted by it within each bucket, in a new folder under ``location``.

    Rows are first hash-partitioned the way the buckets are, so each writer
    task produces one file per bucket instead of one per bucket per task.
    Joins and aggregations on ``key`` between tables bucketed alike then need
    no shuffle. A rerun re-points the name to the new rows.
    """
    spark = df.sparkSession
    _drop_name(spark, table)
    (
        df.repartition(buckets, key)
        .write.format(fmt)
        .bucketBy(buckets, key)
        .sortBy(key)
        .mode("errorifexists")
        .option("path", _run_folder(location))
        .saveAsTable(table)
    )


def read_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a stored table back by its catalog name."""
    return spark.table(table)

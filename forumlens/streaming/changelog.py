"""An idempotent sink for updated aggregates, and its current view.

Streaming aggregations run in update mode: each micro-batch emits only the
keys whose values changed. ``foreachBatch`` appends them to a Parquet log
partitioned by batch id; a replayed batch (after a restart) overwrites its own
partition, so no update is ever counted twice. The current value of a key is
its row from the latest batch that touched it.

The log grows by the keys each batch touches; reading the current values
costs one aggregation over it. A long-running job can store that view as a
table on a schedule and let readers use the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def changelog_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch's updates under ``path``."""

    def write(updates: DataFrame, batch_id: int) -> None:
        (
            updates.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def _log_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BATCH, LongType())])


def create_changelog(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty log at ``path`` (kept as is when it already exists)."""
    spark.createDataFrame([], _log_schema(schema)).write.mode("append").partitionBy(BATCH).parquet(path)


def current_values(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The latest value of every key recorded in the log at ``path``.

    One aggregation per key picks the row of the highest batch id; NULL keys
    form their own group.
    """
    log = spark.read.schema(_log_schema(schema)).parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("latest"))
    return latest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])

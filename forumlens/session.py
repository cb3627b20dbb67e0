"""Where jobs keep what they store, and session settings that suit them.

Stored tables, streaming checkpoints and lineage checkpoints all live under the
folder the session names in ``spark.checkpoint.dir``: on a cluster that is a
shared file system every executor reaches. Without that setting, the
context's own checkpoint folder is used; a local session with neither gets a
fresh temporary folder as its checkpoint folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Settings worth having for these jobs; the caller owns the session and
# decides (the command line applies those a session leaves unset).
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting, the context's checkpoint folder serves; only a local
    session may have neither, and it then gets a new temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="forumlens-"))
        root = context.getCheckpointDir()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, inside this library's own area."""
    return "/".join([shared_root(spark), "forumlens", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def dataset_key(data_dir: str) -> str:
    """A short, stable name for a data folder, so reruns over the same data
    re-point the same stored table names."""
    return uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip("/")).hex[:16]


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    The rows are persisted first, so the plan runs once for both the
    checkpoint write and the caller's next action; the returned DataFrame
    reads the checkpoint files and its lineage starts there.
    """
    shared_root(df.sparkSession)
    kept = df.persist()
    stored = kept.checkpoint(eager=True)
    kept.unpersist()
    return stored


def apply_recommended_settings(spark: SparkSession) -> None:
    """Set each recommended setting the session leaves unset."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)

"""Where stored data goes: the session's checkpoint setting, or a fallback."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

from forumlens.session import dataset_key, fresh_path, shared_path, shared_root

REPO = str(Path(__file__).resolve().parents[1])


def test_paths_follow_the_checkpoint_setting(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_path(spark, "tables", "x") == f"{root}/forumlens/tables/x"
    assert fresh_path(spark, "streams") != fresh_path(spark, "streams")
    assert dataset_key("/data/forum/") == dataset_key("/data/forum")


def test_local_session_without_setting_gets_its_own_folder():
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "from forumlens.session import shared_root, cut_lineage\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
        "root = shared_root(spark)\n"
        "assert cut_lineage(spark.range(3)).count() == 3\n"
        "print(root)\n" % REPO
    )
    env = {**os.environ, "SPARK_CONF_DIR": tempfile.mkdtemp(prefix="no-defaults-")}
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "forumlens-" in done.stdout

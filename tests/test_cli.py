"""The command line finds every dataset job and stores results write-once."""

import os

from forumlens import cli


def test_every_dataset_job_is_listed():
    jobs = cli.available_jobs()
    assert {"forum_behavior_report", "running_user_scores", "streaming_same_day_askers"} <= set(jobs)
    assert "stored_table_location" not in jobs


def test_run_writes_each_result(spark, small, scratch):
    written = cli.run(spark, small, scratch, ["language_mentions", "well_answered_total"])
    assert set(written) == {"language_mentions", "well_answered_total"}
    for name, target in written.items():
        assert os.path.dirname(target) == os.path.join(scratch, name)
        assert spark.read.parquet(target).count() > 0

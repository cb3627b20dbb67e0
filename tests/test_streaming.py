"""Streaming jobs stopped and restarted mid-way end equal to the batch jobs.

The raw tables are cut into files that arrive in two waves (late and
repeated rows included, as in the table); each job drains the first wave,
stops, then resumes from its checkpoint for the second wave, and finally
runs once more with nothing new.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from forumlens.plans import cohorts, ingest, scores, text, threads
from forumlens.plans.inputs import vocabulary
from forumlens.streaming import jobs

PIECES = 6


def _split(table_file: str, folder: str) -> list[str]:
    table = pq.read_table(table_file)
    step = -(-table.num_rows // PIECES)
    files = []
    for i in range(PIECES):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        files.append(path)
    return files


@pytest.fixture(scope="module")
def waves(small, tmp_path_factory):
    staged = tmp_path_factory.mktemp("staged")
    out = {}
    for name in ("raw_questions", "raw_answers"):
        folder = staged / name
        folder.mkdir()
        out[name] = _split(f"{small}/{name}.parquet", str(folder))
    return out


def _arrive(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy2(f, target)


def _run_in_waves(scratch, waves, start):
    sources = {name: os.path.join(scratch, name) for name in waves}
    store = jobs.StreamStore(os.path.join(scratch, "store"))
    trigger = jobs.Trigger(max_files_per_trigger=1)
    for upto in (PIECES // 2, PIECES, PIECES):
        for name, files in waves.items():
            _arrive(files, sources[name], upto)
        start(sources, store, trigger)
    return store


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_ingest_answers(spark, small, waves, scratch):
    def start(src, store, trigger):
        jobs.await_all(jobs.start_ingest_answers(spark, src["raw_answers"], store, trigger))

    store = _run_in_waves(scratch, waves, start)
    _same(jobs.ingest_answers_view(spark, store), ingest.ingest_answers(spark, small))


def test_ingest_questions(spark, small, waves, scratch):
    def start(src, store, trigger):
        jobs.await_all(jobs.start_ingest_questions(spark, src["raw_questions"], store, trigger))

    store = _run_in_waves(scratch, waves, start)
    _same(jobs.ingest_questions_view(spark, store), ingest.ingest_questions(spark, small))


def test_answer_counts(spark, small, waves, scratch):
    def start(src, store, trigger):
        jobs.await_all(jobs.start_answer_counts(spark, src["raw_answers"], store, trigger))

    store = _run_in_waves(scratch, waves, start)
    _same(jobs.answer_counts_view(spark, store), threads.answers_per_question(spark, small))


def test_language_mentions_and_domains(spark, small, waves, scratch):
    terms = vocabulary(spark, small)

    def start(src, store, trigger):
        jobs.await_all(jobs.start_language_mentions(spark, src["raw_questions"], terms, store, trigger))
        jobs.await_all(jobs.start_domain_counts(spark, src["raw_questions"], store, trigger))

    store = _run_in_waves(scratch, waves, start)
    _same(jobs.language_mentions_view(spark, store), text.language_mentions(spark, small))
    _same(jobs.top_domains_view(spark, store), text.top_domains(spark, small))


def test_daily_user_scores(spark, small, waves, scratch):
    def start(src, store, trigger):
        jobs.await_all(jobs.start_daily_user_scores(spark, src["raw_questions"], src["raw_answers"], store, trigger))

    store = _run_in_waves(scratch, waves, start)
    _same(jobs.daily_user_scores_view(spark, store), scores.daily_user_scores(spark, small))


def test_well_answered(spark, small, waves, scratch):
    def start(src, store, trigger):
        jobs.await_all(jobs.start_well_answered(spark, src["raw_questions"], src["raw_answers"], store, trigger))

    store = _run_in_waves(scratch, waves, start)
    _same(jobs.well_answered_view(spark, store), threads.well_answered_questions(spark, small))


def test_same_day_askers(spark, small, waves, scratch):
    def start(src, store, trigger):
        jobs.await_all(jobs.start_same_day_state(spark, src["raw_questions"], src["raw_answers"], store, trigger))

    store = _run_in_waves(scratch, waves, start)
    _same(jobs.same_day_askers_view(spark, store), cohorts.same_day_askers(spark, small))


def test_csv_landing_folder(spark, scratch):
    from forumlens.operators.cleaning import clean_answers
    from forumlens.schemas import RAW_ANSWERS
    from forumlens.streaming.sources import stream_table

    # Made-up answers; bodies span lines and carry quotes.
    rows = [(i, str(i % 3), "2010-01-02T03:04:05Z", 7, i, f'<p>line\n"{i}"</p>') for i in range(1, 41)]
    landing = os.path.join(scratch, "landing")
    for part in range(2):
        (
            spark.createDataFrame(rows[part * 20:(part + 1) * 20], RAW_ANSWERS)
            .coalesce(1)
            .write.option("header", "true")
            .option("escape", '"')
            .csv(os.path.join(landing, f"wave{part}"))
        )
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    for part in range(2):
        folder = os.path.join(landing, f"wave{part}")
        for name in os.listdir(folder):
            if name.endswith(".csv"):
                shutil.copy2(os.path.join(folder, name), os.path.join(incoming, f"{part}-{name}"))
    stream = clean_answers(stream_table(spark, incoming, "raw_answers", max_files_per_trigger=1, fmt="csv"))
    out = os.path.join(scratch, "out")
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(scratch, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = spark.read.parquet(out)
    assert stored.count() == 40
    assert {r.body for r in stored.collect()} == {f'<p>line\n"{i}"</p>' for i in range(1, 41)}

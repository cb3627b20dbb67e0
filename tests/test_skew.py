"""Jobs on a made-up, heavily skewed forum agree with their DuckDB statements.

One question draws a third of all answers and one user writes a third of
them, over many days; repeated rows, orphans and ownerless posts are mixed
in. The rows are made up for this test.
"""

import datetime as dt

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forumlens.plans import cohorts, scores, threads

N_QUESTIONS = 300
N_ANSWERS = 6000
HOT_QUESTION = 7
HOT_USER = 4242


def _stamp(day: dt.date, rng) -> str:
    return f"{day.isoformat()}T{rng.integers(0, 24):02d}:{rng.integers(0, 60):02d}:00Z"


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    rng = np.random.default_rng(5)
    start = dt.date(2010, 1, 1)
    folder = tmp_path_factory.mktemp("skewed")
    q_days = {}
    questions = []
    for qid in range(1, N_QUESTIONS + 1):
        day = start + dt.timedelta(days=int(rng.integers(0, 90)))
        q_days[qid] = day
        owner = "NA" if qid % 37 == 0 else str(int(rng.integers(1, 60)))
        questions.append((qid, owner, _stamp(day, rng), "NA", int(rng.integers(-3, 40)), f"t{qid}", "<p>b</p>"))
    questions += questions[:5]
    answers = []
    for i in range(N_ANSWERS):
        if i % 3 == 0:
            parent = HOT_QUESTION
        elif i % 97 == 0:
            parent = 10_000 + i
        else:
            parent = int(rng.integers(1, N_QUESTIONS + 1))
        owner = str(HOT_USER) if i % 3 == 1 else ("NA" if i % 41 == 0 else str(int(rng.integers(1, 400))))
        base = q_days.get(parent, start)
        day = base + dt.timedelta(days=int(rng.choice([0, 0, 0, 1, 2, 30])))
        answers.append((100_000 + i, owner, _stamp(day, rng), parent, int(rng.integers(-2, 25)), "<p>a</p>"))
    answers += answers[:20]
    q_schema = pa.schema(
        [("Id", pa.int64()), ("OwnerUserId", pa.string()), ("CreationDate", pa.string()),
         ("ClosedDate", pa.string()), ("Score", pa.int32()), ("Title", pa.string()), ("Body", pa.string())]
    )
    a_schema = pa.schema(
        [("Id", pa.int64()), ("OwnerUserId", pa.string()), ("CreationDate", pa.string()),
         ("ParentId", pa.int64()), ("Score", pa.int32()), ("Body", pa.string())]
    )
    pq.write_table(pa.Table.from_pylist([dict(zip(q_schema.names, r)) for r in questions], q_schema),
                   folder / "raw_questions.parquet")
    # Answers arrive as several files, as a large export would.
    answer_table = pa.Table.from_pylist([dict(zip(a_schema.names, r)) for r in answers], a_schema)
    (folder / "raw_answers.parquet").mkdir()
    step = -(-answer_table.num_rows // 8)
    for i in range(8):
        pq.write_table(answer_table.slice(i * step, step), folder / "raw_answers.parquet" / f"part-{i}.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_questions AS SELECT * FROM '{folder}/raw_questions.parquet'")
    con.execute(f"CREATE VIEW raw_answers AS SELECT * FROM '{folder}/raw_answers.parquet/*.parquet'")
    return str(folder), con


JOBS = [
    (scores.running_user_scores, scores.RUNNING_USER_SCORES_SQL),
    (scores.daily_user_scores, scores.DAILY_USER_SCORES_SQL),
    (threads.well_answered_questions, threads.WELL_ANSWERED_QUESTIONS_SQL),
    (threads.best_answers, threads.BEST_ANSWERS_SQL),
    (threads.first_answer_delay, threads.FIRST_ANSWER_DELAY_SQL),
    (cohorts.answerer_stats, cohorts.ANSWERER_STATS_SQL),
    (cohorts.same_day_counts, cohorts.SAME_DAY_COUNTS_SQL),
    (cohorts.same_day_answerers, cohorts.SAME_DAY_ANSWERERS_SQL),
    (cohorts.user_retention, cohorts.USER_RETENTION_SQL),
    (cohorts.user_activity_summary, cohorts.USER_ACTIVITY_SUMMARY_SQL),
]


def _rows(rows):
    return sorted(repr(tuple(r)) for r in rows)


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_skewed_forum_matches_sql(spark, skewed, job, sql):
    folder, con = skewed
    got = _rows(job(spark, folder).collect())
    want = _rows(con.execute(sql).fetchall())
    assert got
    assert got == want


def test_hot_user_and_thread_are_present(spark, skewed):
    folder, _ = skewed
    stats = {r.user_id: r.answer_count for r in cohorts.answerer_stats(spark, folder).collect()}
    assert stats[HOT_USER] >= N_ANSWERS // 3 - 100
    counts = {r.question_id: r.answer_count for r in threads.answers_per_question(spark, folder).collect()}
    assert counts[HOT_QUESTION] >= N_ANSWERS // 3


def test_hot_thread_is_split_by_adaptive_execution(spark, skewed):
    folder, _ = skewed
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = threads.threads(spark, folder)
        assert len(joined.collect()) > N_ANSWERS // 3
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in plan
    assert "skew=true" in plan

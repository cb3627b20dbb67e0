"""The well-answered predictor on held-out rows, and topic assignment."""

import pandas as pd

from forumlens.operators.threads import answers_per_question
from forumlens.plans.inputs import answers, questions


def _auc(labels, scores):
    frame = pd.DataFrame({"y": labels, "s": scores})
    ranks = frame["s"].rank()
    pos = frame["y"].sum()
    neg = len(frame) - pos
    return (ranks[frame["y"] == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_clusters_separate_distinct_topics(spark):
    from forumlens.operators.learning import question_topic_clusters
    from forumlens.schemas import QUESTIONS

    # Made-up questions on two topics with disjoint words and terms.
    java = "<p>Java servlet spring bean maven jar classpath</p><pre><code>public static void</code></pre>"
    python = "<p>Python pandas dataframe numpy django virtualenv pip</p>"
    rows = [(i, 1, None, None, 0, "t", java if i % 2 else python) for i in range(1, 201)]
    questions = spark.createDataFrame(rows, QUESTIONS)
    topics = question_topic_clusters(questions, ["Java", "Python"], topics=2)
    by_topic = {}
    for r in topics.collect():
        by_topic.setdefault(r.topic, set()).add(r.question_id % 2)
    assert sorted(map(sorted, by_topic.values())) == [[0], [1]]

"""Dataset jobs over the graph of askers and answerers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import graph as ops
from forumlens.plans.inputs import CLEANED_POSTS_SQL, answers, questions
from forumlens.session import shared_root


def user_interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into communities linked by answering each other."""
    shared_root(spark)
    edges = ops.interaction_edges(questions(spark, data_dir), answers(spark, data_dir))
    return ops.connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of users in the weighted graph of who answers whom."""
    shared_root(spark)
    return ops.page_rank(ops.interaction_edges(questions(spark, data_dir), answers(spark, data_dir)))


USER_INTERACTION_COMPONENTS_SQL = f"""
WITH RECURSIVE {CLEANED_POSTS_SQL},
edges AS (
  SELECT DISTINCT q.user_id AS a, a.user_id AS b
  FROM questions q JOIN answers a ON q.question_id = a.question_id
  WHERE q.user_id IS NOT NULL AND a.user_id IS NOT NULL AND q.user_id <> a.user_id
),
links AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(node, label) AS (
  SELECT a, a FROM links
  UNION
  SELECT l.b, r.label FROM reach r JOIN links l ON l.a = r.node
)
SELECT node AS user_id, min(label) AS component_id FROM reach GROUP BY node
"""

"""Graphs of who answers whom: communities and influence.

Both algorithms are iterative DataFrame jobs. Each round is a handful of
joins and aggregations keyed by node; a node with a huge degree (a user who
answers a large share of all questions) is handled by map-side partial
aggregation and adaptive skew-join splitting rather than by one task. Rounds
cut their lineage with reliable checkpoints in the session's checkpoint
folder, so a lost executor only replays the current round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import cut_lineage

DAMPING = 0.85


def interaction_edges(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Weighted asker -> answerer edges over thread rows with two different,
    known users; the weight counts thread rows (repeats multiply).

    Each side is first reduced to (question, user, copies), so a mega-thread
    reaches the join as one row per distinct answerer.
    """
    asked = (
        questions.where(F.col("question_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("question_id", F.col("user_id").alias("src"))
        .agg(F.count(F.lit(1)).alias("q_rows"))
    )
    answered = (
        answers.where(F.col("question_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("question_id", F.col("user_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("a_rows"))
    )
    pairs = asked.join(answered, "question_id", "inner").where(F.col("src") != F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.sum(F.col("q_rows") * F.col("a_rows")).alias("weight"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(lowest, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    lowest = oriented.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    leaves = oriented.join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return leaves.unionByName(centres).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node on an edge with the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the
    edge set stops changing; it then forms one star per component centred on
    its smallest node. ``edges`` has columns ``a`` and ``b``.
    """
    current = cut_lineage(
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    size = current.count()
    for _ in range(max_rounds):
        step = cut_lineage(_small_star(_large_star(current)))
        step_size = step.count()
        unchanged = step_size == size and step.join(current, ["a", "b"], "left_anti").isEmpty()
        current, size = step, step_size
        if unchanged:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    leaves = current.select(F.col("a").alias("user_id"), F.col("b").alias("component_id"))
    centres = current.select(F.col("b").alias("user_id"), F.col("b").alias("component_id"))
    return leaves.unionByName(centres).distinct()


def page_rank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
    block: int = 10,
) -> DataFrame:
    """PageRank of the nodes on weighted edges (``src``, ``dst``, ``weight``).

    The ranks solve rank(v) = (1-d)/N + d * (sum over u->v of rank(u) *
    w(u,v)/W(u) + D/N), with W(u) the out-weight of u and D the rank held by
    nodes without out-edges; they sum to 1.

    Teleporting and the spread of dangling rank are both uniform, so the ranks
    are proportional to the solution y of y = 1/N + d * P'y, where P' moves rank
    along the edges only. Iterating that needs no global sum per step: steps
    run in blocks of ``block`` inside one job, a reliable checkpoint ends each
    block, and one comparison per block stops the loop once no value moves by
    more than ``tolerance`` relative to itself. One sum normalises at the end.
    """
    edges = cut_lineage(edges)
    out_weight = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_weight"))
    nodes = cut_lineage(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("user_id"), F.lit(0.0).alias("rank"))
    share = cut_lineage(
        edges.join(out_weight.withColumnRenamed("node", "src"), "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))
    )

    def step(y: DataFrame) -> DataFrame:
        received = (
            share.join(y.select(F.col("node").alias("src"), "y"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("share") * F.col("y")).alias("received"))
        )
        return nodes.join(received, "node", "left").select(
            "node", (F.lit(1.0 / n) + damping * F.coalesce("received", F.lit(0.0))).alias("y")
        )

    y = nodes.select("node", F.lit(1.0 / n).alias("y"))
    kept = None
    done = 0
    while True:
        for _ in range(block - 1):
            y = step(y)
        y = cut_lineage(y)
        if kept is not None:
            kept.unpersist()
        following = kept = step(y).cache()
        moved = (
            following.join(y.withColumnRenamed("y", "previous"), "node")
            .agg(F.max(F.abs(F.col("y") - F.col("previous")) / F.col("y")))
            .first()[0]
        )
        y, done = following, done + block
        if moved <= tolerance:
            break
        if done >= max_iterations:
            raise RuntimeError(f"ranks did not settle in {max_iterations} iterations")
    total = y.agg(F.sum("y")).first()[0]
    return y.select(F.col("node").alias("user_id"), (F.col("y") / F.lit(total)).alias("rank"))

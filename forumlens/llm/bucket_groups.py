"""Groups of linked rows among rows that share buckets.

Comparing each member of a bucket with a few others finds most links, and settles
small buckets. In the others, members that are still in different groups are
compared pair by pair. A bucket is cut into blocks, and each pair of blocks is
compared in a task of its own, so a large bucket spreads out.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.operators.graph import connected_components
from forumlens.session import cut_lineage


def spanning_forest(pairs: Iterable[tuple[int, int]], roots: dict[int, int] | None = None) -> list[tuple[int, int]]:
    """The pairs that connect what the pairs before them leave apart."""
    roots = {} if roots is None else roots
    forest = []
    for a, b in pairs:
        root_a, root_b = find_root(roots, a), find_root(roots, b)
        if root_a != root_b:
            roots[root_a] = root_b
            forest.append((a, b))
    return forest


def find_root(roots: dict[int, int], node: int) -> int:
    """The node that stands for all that are connected with ``node``."""
    while (above := roots.get(node, node)) != node:
        roots[node] = node = roots.get(above, above)
    return node


def unsettled_blocks(members: DataFrame, compared: int, block: int) -> DataFrame:
    """Deal out the pairs of bucket members that are in different groups.

    ``members`` has ``bucket``, ``id`` and ``group``; buckets of at most ``compared``
    members are settled. A pair of blocks is a ``bucket``, ``low`` and ``high``. Its
    rows on the ``lower`` side are to be compared with those on the other. The
    largest group of a bucket, marked ``main``, is only on the other side, since its
    members needn't be compared with each other.
    """
    counts = members.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("bucket").agg(F.sum("n").alias("size"), F.max(F.struct("n", "group")).alias("most"))
    unsettled = sizes.where((F.col("size") > compared) & (F.col("most.n") < F.col("size"))).select(
        "bucket",
        F.col("most.group").alias("largest"),
        F.ceil((F.col("size") - F.col("most.n")) / block).cast("int").alias("lows"),
        F.ceil(F.col("size") / block).cast("int").alias("highs"),
    )
    dealt = members.join(unsettled, "bucket").withColumn("main", F.col("group") == F.col("largest"))

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def each(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    columns = ["bucket", "id", "group", "main"]
    lower = dealt.where(~F.col("main")).select(
        *columns, F.lit(True).alias("lower"), own("lows").alias("low"), each("highs").alias("high")
    )
    return lower.unionByName(
        dealt.select(*columns, F.lit(False).alias("lower"), each("lows").alias("low"), own("highs").alias("high"))
    )


def connect_members(
    members: DataFrame, links: DataFrame, compared: int, block: int, compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The linked members: ``id`` and ``group``, the smallest id that links lead to.

    ``links`` (``a``, ``b``) are those found so far, among them all of buckets of at
    most ``compared`` members. ``compare`` gets the blocks of what is unsettled and
    returns links between groups.
    """
    found = connected_components(links).select(F.col("user_id").alias("id"), F.col("component_id").alias("group"))
    found = cut_lineage(found)
    grouped = members.join(found, "id", "left").withColumn("group", F.coalesce("group", "id"))
    joined = connected_components(compare(unsettled_blocks(grouped, compared, block))).select(
        F.col("user_id").alias("group"), F.col("component_id").alias("whole")
    )
    # A member without an earlier link is a group of its own.
    nodes = found.unionByName(joined.select(F.col("group").alias("id"), "group")).distinct()
    return nodes.join(joined, "group", "left").select("id", F.coalesce("whole", "group").alias("group"))

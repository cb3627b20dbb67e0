"""Near duplicates among embeddings by cross-polytope hashing.

A fast random rotation (sign flips and Hadamard transforms) spreads a unit vector
evenly; its largest coordinate, with sign, names the corner of the cross-polytope
that it is closest to. Near vectors share such corners. Every table of buckets
combines three rotations, and a vector also enters the buckets of its second-best
corners, so few tables find nearly all pairs. Vectors that meet in a bucket are
compared by their exact cosine unless other links connect them already; within a
group all links are counted.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.bucket_groups import connect_members, spanning_forest
from forumlens.llm.corpus import read_table
from forumlens.session import cut_lineage

COSINE = 0.9
TABLES = 8
# Corners of a table's three rotations that a vector enters: the best ones, then a
# second best in one or two of them.
PROBES = ((0, 0, 0), (0, 0, 1), (0, 1, 0), (1, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0))
# Vectors hashed at a time, few enough for a processor's cache.
SLICE = 256
# Vectors compared with each other at once; a larger group is split into such blocks.
BLOCK = 1024
# Vectors of a bucket that its other vectors are compared with first.
PARTNERS = 3


@lru_cache(maxsize=8)
def _signs(size: int) -> np.ndarray:
    return np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, 3, 3, size))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply a Hadamard transform to each column, once per row of ``signs``."""
    size, count = vectors.shape
    for flips in signs:
        vectors = vectors * flips[:, None]
        step = 1
        while step < size:
            pairs = vectors.reshape(-1, 2, step, count)
            vectors = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], 1).reshape(size, count)
            step *= 2
    return vectors


def best_corners(turned: np.ndarray) -> np.ndarray:
    """The numbers of the two closest corners to each column, the closest one first."""
    sizes, columns = np.abs(turned), np.arange(turned.shape[1])
    first = sizes.argmax(0)
    sizes[first, columns] = -1
    best = np.stack([first, sizes.argmax(0)])
    return 2 * best + (turned[best, columns] > 0)


def bucket_numbers(vectors: np.ndarray) -> np.ndarray:
    """The buckets of unit vectors of one dimension, a row of distinct numbers each."""
    dimension = vectors.shape[1]
    size = 1 << max(1, (dimension - 1).bit_length())
    # A vector is a column, so that each step of a transform adds up whole rows.
    padded = np.zeros((size, len(vectors)))
    padded[:dimension] = vectors.T
    buckets = []
    for table, turns in enumerate(_signs(size)):
        corners = [best_corners(rotate(padded, signs)) for signs in turns]
        for probe in PROBES:
            number = np.full(len(vectors), dimension * TABLES + table)
            for corner, place in zip(corners, probe):
                number = number * 2 * size + corner[place]
            buckets.append(number)
    return np.column_stack(buckets).astype(np.int64)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one dimension as double-precision rows of length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # The largest component first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_buckets(vectors: DataFrame) -> DataFrame:
    """Every vector's buckets: ``vec_id`` and ``bucket``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding"))
            for size in sizes.unique().to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                for at in range(0, part.num_rows, SLICE):
                    rows = part.slice(at, SLICE)
                    buckets = bucket_numbers(_matrix(rows.column("embedding")))
                    ids = rows.column("vec_id").take(pa.array(np.repeat(np.arange(len(buckets)), buckets.shape[1])))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(buckets.ravel())], ["vec_id", "bucket"])

    return vectors.mapInArrow(hashed, "vec_id bigint, bucket bigint")


def shared_buckets(vectors: DataFrame) -> DataFrame:
    """The buckets that several vectors are in: ``bucket``, ``vec_id`` and ``partner``.

    The few partners of a bucket are picked by hash, and so are different ones in
    each. As every vector is in many buckets, even one that all vectors are in has
    a small share of the rows.
    """
    bucket = Window.partitionBy("bucket")
    place = F.row_number().over(bucket.orderBy(F.xxhash64("bucket", "vec_id"), "vec_id"))
    size = F.count(F.lit(1)).over(bucket)
    # Dealt out first, so that the hashes to sort by aren't shuffled.
    dealt = vector_buckets(vectors).repartition("bucket")
    placed = dealt.withColumns({"partner": place <= PARTNERS, "size": size})
    return cut_lineage(placed.where("size > 1").drop("size"))


def linked_pairs(members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Links ``a``, ``b`` between each vector of a bucket and the bucket's partners."""
    partners = members.where("partner").select("bucket", F.col("vec_id").alias("partner"))
    pairs = (
        members.select("bucket", "vec_id")
        .join(partners, "bucket")
        .where("vec_id != partner")
        .select(F.least("vec_id", "partner").alias("a"), F.greatest("vec_id", "partner").alias("b"))
        .distinct()
    )
    for side in ("a", "b"):
        pairs = pairs.join(vectors.select(F.col("vec_id").alias(side), F.col("embedding").alias(f"of_{side}")), side)
    pairs = pairs.where(F.size("of_a") == F.size("of_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("of_a"))
            for size in sizes.unique().to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                near = np.einsum("ij,ij->i", _matrix(part.column("of_a")), _matrix(part.column("of_b"))) >= cosine
                yield part.select(["a", "b"]).filter(pa.array(near))

    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a bigint, b bigint")


def linked_groups(blocks: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Links ``a``, ``b`` between groups that have near vectors in a pair of blocks.

    Most buckets are small, so a call of ``compare`` gets as many pairs of blocks as
    have about the rows of two whole blocks.
    """
    payload = vectors.select(F.col("vec_id").alias("id"), "embedding", F.size("embedding").alias("size"))
    blocks = cut_lineage(blocks)
    calls = blocks.count() // (2 * BLOCK) + 1
    pair = ["bucket", "low", "high"]

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in [*pair, "lower"]])
        keys = np.column_stack([table[name].to_numpy() for name in pair])
        starts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        rows, groups, lower = _matrix(table["embedding"]), table["group"].to_numpy(), table["lower"].to_numpy()
        links: list[tuple[int, int]] = []
        roots: dict[int, int] = {}
        for start, end in zip([0, *starts], [*starts, len(rows)]):
            # Rows on the lower side are sorted last.
            middle = end - np.count_nonzero(lower[start:end])
            first, second = slice(middle, end), slice(start, middle)
            near = rows[first] @ rows[second].T >= cosine
            at, to = np.nonzero(near & (groups[first, None] != groups[second]))
            if len(at):
                found = np.unique(np.column_stack([groups[first][at], groups[second][to]]), axis=0)
                links += spanning_forest(found.tolist(), roots)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    dealt = blocks.withColumn("call", F.pmod(F.xxhash64(*pair), F.lit(calls))).join(payload, "id")
    columns = ["call", "size", *pair, "lower", "group", "embedding"]
    return dealt.select(columns).groupBy("call", "size").applyInArrow(compare, "a bigint, b bigint")


def count_links(groups: DataFrame, cosine: float) -> DataFrame:
    """Each vector's exact number of links: ``vec_id`` and ``n_links``.

    ``groups`` has ``component_id``, ``vec_id`` and ``embedding``. All links of a
    vector lie in its component. A component is cut into blocks, and each pair of
    blocks is compared in a task of its own, so a large one spreads out.
    """
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = (
        groups.join(sizes, "component_id")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "own", "vec_id", "embedding")
    )

    def compare(table: pa.Table) -> pa.Table:
        low = pc.equal(table["own"], table["low"])
        same = table["low"][0].as_py() == table["high"][0].as_py()
        first, second = table.filter(low), table if same else table.filter(pc.invert(low))
        if not first.num_rows or not second.num_rows:
            return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        near = _matrix(first["embedding"]) @ _matrix(second["embedding"]).T >= cosine
        if same:
            np.fill_diagonal(near, False)
            return pa.table({"vec_id": first["vec_id"], "links": near.sum(1, dtype=np.int64)})
        ids = pa.concat_arrays([*first["vec_id"].chunks, *second["vec_id"].chunks])
        return pa.table({"vec_id": ids, "links": np.r_[near.sum(1), near.sum(0)].astype(np.int64)})

    counted = dealt.groupBy("component_id", "low", "high").applyInArrow(compare, "vec_id bigint, links bigint")
    return counted.groupBy("vec_id").agg(F.sum("links").alias("n_links"))


def group_near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Group near vectors: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one dimension whose cosine reaches ``cosine`` are linked.
    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept``
    marks the vector that bears it. Null and zero vectors and those with null or
    non-finite components have no links. Rows that repeat a ``vec_id`` count as one
    vector; an empty table stays empty; other columns are ignored.
    """
    vectors = cut_lineage(embeddings.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    members = shared_buckets(usable)
    groups = connect_members(
        # Partners have been compared with all others of their buckets.
        members.where("NOT partner").select("bucket", F.col("vec_id").alias("id")),
        linked_pairs(members, usable, cosine),
        1,
        BLOCK,
        lambda blocks: linked_groups(blocks, usable, cosine),
    )
    labels = cut_lineage(groups.select(F.col("id").alias("vec_id"), F.col("group").alias("component_id")))
    counts = count_links(usable.join(labels, "vec_id"), cosine)
    return (
        vectors.select("vec_id")
        .join(labels, "vec_id", "left")
        .join(counts, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return group_near_vectors(read_table(spark, data_dir, "embeddings"))

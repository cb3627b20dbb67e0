"""Near copies of texts by order min-hashing, checked by banded alignment.

Texts are sequences of five-word shingles, each labelled by how often it occurred
before, so repeats count. A sketch keeps the few smallest shingles under one hash
order, in the order of the text; two texts share it if they share both shingles and
their sequence, which is what few edits leave intact. Texts that share one of
several sketches are candidates, and are linked if an alignment of their shingles
covers enough of both. Only candidates that other links connect already are not
compared.
"""

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.bucket_groups import connect_members, find_root, spanning_forest
from forumlens.llm.corpus import add_from_texts, read_table
from forumlens.session import cut_lineage, fresh_path

SHINGLE = 5
SIMILARITY = 0.8
# Sketches of each text, and shingles in a sketch. Two texts of similarity 0.8 share a
# given sketch half the time, and miss all of them once in a million.
SKETCHES = 20
SKETCH_SIZE = 3

_WORDS = re.compile(r"[^\W_]+")
# Odd multipliers, each an order of its own, from a fixed seed.
_ORDERS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


class _WordDigests(dict):
    """Digests of the words met, computed once each and forgotten when too many."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = number = _digest(word.encode())
        return number


_DIGESTS = _WordDigests()
_PACKER, _UNPACKER = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


def word_numbers(text: str) -> np.ndarray:
    """The words of a text, regardless of case and symbols, as 64-bit digests."""
    return _numbers(_WORDS.findall(text.lower()))


def _numbers(words: list[str]) -> np.ndarray:
    return np.fromiter(map(_DIGESTS.__getitem__, words), np.int64, len(words)).view(np.uint64)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each shingle with its number of earlier occurrences.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    if not len(words):
        return np.empty(0, np.uint64)
    size = min(SHINGLE, len(words))
    windows = np.lib.stride_tricks.sliding_window_view(words, size)
    digests = np.full(len(windows), size, np.uint64)
    for column in windows.T:
        digests = (digests ^ column) * _MIX
        digests ^= digests >> np.uint64(29)
    order = np.argsort(digests, kind="stable")
    ranked = digests[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    if len(first) < len(ranked):
        earlier = np.arange(len(ranked)) - np.repeat(first, np.diff(np.r_[first, len(ranked)]))
        # First occurrences keep their digest, which texts without the repeats share.
        repeats = earlier > 0
        mixed = (ranked[repeats] + earlier[repeats].astype(np.uint64)) * _MIX
        digests[order[repeats]] = mixed ^ (mixed >> np.uint64(31))
    return digests


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """The order min-hash sketches of a text as 64-bit digests."""
    ranks = shingles[None, :] * _ORDERS[:, None]
    size = min(SKETCH_SIZE, len(shingles))
    least = np.argpartition(ranks, size - 1, 1)[:, :size]
    least.sort(1)  # back into text order
    digests = _ORDERS.copy()
    for column in shingles[least].T:
        digests = (digests ^ column) * _MIX
        digests ^= digests >> np.uint64(29)
    return digests


def packed_words(line: str) -> bytes:
    """The words of a text, compressed once for all the ways they travel."""
    return _PACKER.compress(line.encode())


def packed_shingles(packed: bytes) -> np.ndarray:
    """The labelled shingles of packed words."""
    return labelled_shingles(_numbers(_UNPACKER.decompress(packed).decode().split(" ")))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles in the best alignment, over all of both; 0 if under ``least``.

    Labelled shingles are unique in a text, so the best alignment is the longest
    run of shared ones that advances in both. An alignment that reaches ``least``
    can't stray further than the band.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=False, return_indices=True)
    total = len(a) + len(b)
    if len(at_a) < least * (total - len(at_a)):
        return 0.0
    near = np.abs(at_a - at_b) <= (1 - least) * max(len(a), len(b)) + 1
    places = at_b[near][np.argsort(at_a[near])]
    ends: list[int] = []
    if np.all(places[1:] > places[:-1]):
        aligned = len(places)
    else:
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        aligned = len(ends)
    return aligned / (total - aligned) if aligned >= least * (total - aligned) else 0.0


# Texts of a bucket that its other texts are compared with first.
CENTRES = 4
# Texts compared with as many others at once; a larger bucket is split into such blocks.
BLOCK = 512


def sketch_texts(docs: DataFrame) -> DataFrame:
    """Add ``copy_key`` (equal for texts of the same words), ``words`` and ``sketches``.

    ``words`` are packed. Texts without a word get nulls. The text itself is dropped.
    """

    def sketch(texts: list[str | None]) -> tuple[list, list, list]:
        keys, joined, sketches = [], [], []
        for text in texts:
            words = _WORDS.findall((text or "").lower())
            line = " ".join(words)
            keys.append(_digest(line.encode()) if words else None)
            joined.append(packed_words(line) if words else None)
            sketches.append(order_sketches(labelled_shingles(_numbers(words))).view(np.int64) if words else None)
        return keys, joined, sketches

    # Words compress better than their digests.
    fields = {"copy_key": pa.int64(), "words": pa.binary(), "sketches": pa.list_(pa.int64())}
    return add_from_texts(docs, fields, lambda: sketch)


def shared_buckets(texts: DataFrame) -> DataFrame:
    """The sketches that several texts have: ``bucket``, ``copy_key`` and ``size``."""
    buckets = texts.select("copy_key", F.explode(F.array_distinct("sketches")).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return cut_lineage(buckets.join(shared, "bucket"))


def central_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each text of a bucket and the bucket's most central ones.

    In a large group of near copies most texts resemble the one they all derive
    from, and that one shares the most sketches with others. So these pairs link
    most of such a group.
    """
    central = members.groupBy("copy_key").agg(F.sum("size").alias("weight"))
    order = Window.partitionBy("bucket").orderBy(F.desc("weight"), "copy_key")
    centres = (
        members.join(central, "copy_key")
        .select("bucket", "weight", "copy_key", F.row_number().over(order).alias("place"))
        .where(F.col("place") <= CENTRES)
        .select("bucket", F.col("copy_key").alias("centre"))
    )
    return (
        members.join(centres, "bucket")
        .where(F.col("copy_key") != F.col("centre"))
        .select(F.least("copy_key", "centre").alias("a"), F.greatest("copy_key", "centre").alias("b"))
        .distinct()
    )


def aligned_pairs(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose alignment reaches ``similarity``."""
    involved = texts.select("copy_key", "words")
    for side in ("a", "b"):
        named = involved.select(F.col("copy_key").alias(side), F.col("words").alias(f"words_{side}"))
        pairs = pairs.join(named, side)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(maxsize=256)(packed_shingles)
        for batch in batches:
            sides = zip(batch.column("words_a").to_pylist(), batch.column("words_b").to_pylist())
            linked = [aligned_similarity(shingles(a), shingles(b), similarity) > 0 for a, b in sides]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("a", "b", "words_a", "words_b").mapInArrow(align, "a bigint, b bigint")


def linked_groups(blocks: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` between groups that have near copies in a pair of blocks."""

    def compare(table: pa.Table) -> pa.Table:
        roots: dict[int, int] = {}
        links = spanning_forest(_near_groups(table, similarity, roots), roots)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    payload = texts.select(F.col("copy_key").alias("id"), "words", "sketches")
    return blocks.join(payload, "id").groupBy("bucket", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def _near_groups(table: pa.Table, similarity: float, roots: dict[int, int]) -> Iterator[tuple[int, int]]:
    """The groups of near copies, one from each side of a pair of blocks.

    Texts that share several sketches are compared in the bucket of the first one,
    and no more once ``roots`` connects their groups.
    """
    first, second = table.filter(table["lower"]), table.filter(pc.invert(table["lower"]))
    if not first.num_rows or not second.num_rows:
        return
    bucket = table["bucket"][0].as_py()
    sides = []
    for side in (first, second):
        shingles = list(map(packed_shingles, side["words"].to_pylist()))
        sketches = np.array(side["sketches"].to_pylist(), np.int64)
        sides.append((shingles, sketches, side["id"].to_numpy(), side["group"].to_numpy()))
    (texts, sketches, ids, groups), (others, other_sketches, other_ids, other_groups) = sides
    lengths = np.array([len(x) for x in others])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    known, numbers = np.unique(np.concatenate(others), return_inverse=True)
    # Two texts outside the main group stand on both sides, and are compared once.
    main = second["main"].to_numpy()
    for text, sketch, number, group in zip(texts, sketches, ids, groups.tolist()):
        same = other_sketches == sketch
        here = same.any(1) & (sketch[same.argmax(1)] == bucket)
        wanted = here & (other_groups != group) & (main | (other_ids > number))
        if not wanted.any():
            continue
        held = np.isin(known, text, assume_unique=True)
        common = np.add.reduceat(held[numbers], starts, dtype=np.int64)
        for at in np.flatnonzero(wanted & (common >= similarity * (len(text) + lengths - common))).tolist():
            other = int(other_groups[at])
            if find_root(roots, group) != find_root(roots, other) and aligned_similarity(text, others[at], similarity):
                yield group, other


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Group near copies: all columns but the text, ``component_id`` and ``kept``.

    Texts with the same words, or linked by similarity, form a group; its
    ``component_id`` is its smallest ``doc_id``, whose document alone is ``kept``.
    A text without a word, null ones included, is in no group and kept. Repeated
    rows are copies of each other; where ids repeat, so does ``kept``. An empty
    table stays empty; columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "near_copies")
    sketch_texts(docs.drop("component_id", "kept")).write.parquet(folder, compression="zstd")
    stored = spark.read.parquet(folder)
    texts = stored.where("copy_key IS NOT NULL").dropDuplicates(["copy_key"])
    members = shared_buckets(texts.select("copy_key", "sketches"))
    groups = connect_members(
        members.select("bucket", F.col("copy_key").alias("id")),
        aligned_pairs(central_pairs(members), texts),
        CENTRES + 1,
        BLOCK,
        lambda blocks: linked_groups(blocks, texts),
    ).withColumnRenamed("id", "copy_key")
    rows = stored.drop("words", "sketches").join(groups, "copy_key", "left")
    rows = rows.withColumn("group", F.coalesce("group", "copy_key"))
    first = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labelled = rows.join(first, "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    kept = F.col("copy_key").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))
    return labelled.withColumn("kept", kept).drop("group", "copy_key")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of all documents."""
    return group_near_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))

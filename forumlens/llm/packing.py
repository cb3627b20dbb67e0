"""Packing tokenised documents into sequences of a fixed window, best fit decreasing.

A document longer than the window is first cut into full windows. What remains
of it, and every shorter document, is placed whole, longest first, into the open
window it fills most tightly; a segment tree over the remaining capacities finds
that window. Each Spark partition packs the pieces dealt to it, so no task sees
the whole corpus, and only its last few windows can stay loosely filled.
"""

import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from forumlens.llm.corpus import add_from_texts, read_table, tokenizer_file
from forumlens.llm.piece_store import PieceStore

WINDOW = 2048
END_OF_DOCUMENT = 1
# Documents encoded at a time.
SLICE = 1000


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree of their counts."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, capacity: int, window: int) -> None:
        """Keep a window open that can still take ``capacity`` tokens."""
        if capacity:
            self.windows[capacity].append(window)
            self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the tightest window that fits."""
        node = length + self.leaves
        if not self.counts[node]:
            # Climb until a right-hand neighbour has windows, then go down its left edge.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: Sequence[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """The window number and offset of each piece; ``lengths`` must not increase."""
    opened, numbers, offsets = OpenWindows(window), [], []
    count = 0
    for length in lengths:
        found = opened.take_tightest(length)
        if found is None:
            found, count = (window, count), count + 1
        capacity, number = found
        numbers.append(number)
        offsets.append(window - capacity)
        opened.add(capacity - length, number)
    return numbers, offsets


@lru_cache(maxsize=2)
def stored_tokenizer(path: str) -> PieceStore:
    """The ``tokenizers`` library's encoder of a file behind a store of pieces."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import Sequence as Steps
    from tokenizers.pre_tokenizers import WhitespaceSplit

    # A task has one core; threads of the library's own would only cost time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
    suffix = tokenizer.model.end_of_word_suffix
    for each in (tokenizer, plain):
        each.no_truncation()
        each.no_padding()
    split = tokenizer.pre_tokenizer.pre_tokenize_str("ab" + punctuation)
    if not suffix or len(split) != 2 or tokenizer.encode(" \n\t ", add_special_tokens=False).ids:
        raise ValueError(f"{path} doesn't mark the ends of words, so texts can't be encoded in pieces")
    # Words of letters are lower-cased already, and only need parting from each other.
    plain.normalizer = None
    plain.pre_tokenizer = Steps([WhitespaceSplit(), tokenizer.pre_tokenizer[1]])

    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        ends[i] = token.endswith(suffix)
    specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}

    def encode_words(words: list[str]) -> dict[str, bytes]:
        # Each call costs more than a word, so words go to the library a hundred at a time.
        lines = [" ".join(words[at : at + 100]) for at in range(0, len(words), 100)]
        found = plain.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, "<u4") for x in found]) if found else np.zeros(0, "<u4")
        # The last token of a word shows its end.
        raw, stops = ids.tobytes(), (4 * np.flatnonzero(ends[ids]) + 4).tolist()
        return {word: raw[start:stop] for word, start, stop in zip(words, [0, *stops], stops, strict=False)}

    def encode(texts: list[str]) -> list[bytes]:
        # Punctuation after a word of letters is parted from it; other texts stay whole.
        stems = [text.rstrip(punctuation) for text in texts]
        stems = [stem if stem.isalpha() else "" for stem in stems]
        rests = [text[len(stem) :] for text, stem in zip(texts, stems)]
        found = encode_words(list(filter(None, set(stems)))) | {"": b""}
        others = list(set(rests))
        for text, x in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            found[text] = struct.pack(f"<{len(x.ids)}I", *x.ids)
        return [found[stem] + found[rest] for stem, rest in zip(stems, rests)]

    return PieceStore(encode, list(specials))


def document_pieces(docs: DataFrame, path: str, window: int = WINDOW) -> DataFrame:
    """Cut every document's ids, closed by an end-of-document id, into windows.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def prepare():
        tokenizer = stored_tokenizer(path)

        def cut(texts: list[str | None]) -> list[list]:
            ids = [x + end for x in tokenizer.encode_batch([text or "" for text in texts])]
            return [[[x[at : at + 4 * window] for at in range(0, len(x), 4 * window)] for x in ids],
                    [len(x) // 4 for x in ids]]

        return cut

    fields = {"pieces": pa.list_(pa.binary()), "doc_tokens": pa.int64()}
    tokenised = add_from_texts(docs.select("doc_id", "text"), fields, prepare, SLICE)
    start = F.col("place") * window
    return tokenised.select("doc_id", "doc_tokens", F.posexplode("pieces").alias("place", "ids")).select(
        "doc_id",
        start.cast("bigint").alias("start"),
        F.least(F.lit(window), F.col("doc_tokens") - start).cast("bigint").alias("length"),
        "ids",
        "doc_tokens",
    )


def pack_documents(docs: DataFrame, path: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``path`` is a tokenizer file of the ``tokenizers`` library. Returns one row
    per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence. A null or empty text is a document of its
    closing id alone; repeated rows are packed each for itself; an empty table
    gives no rows; other columns are ignored.
    """
    pieces = document_pieces(docs, path, window)
    order = [(c, "descending") for c in ["length", "doc_id", "start", "doc_tokens", "ids"]]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            # Sorted by all columns, so that a repeated task numbers windows alike.
            table = pa.Table.from_batches(batches).combine_chunks()
            del batches
            places = pc.sort_indices(table, order)
            numbers, offsets = best_fit_decreasing(table["length"].take(places).to_pylist(), window)
            first = TaskContext.get().partitionId() << 32
            added = [pa.array([first + n for n in numbers], pa.int64()), pa.array(offsets, pa.int64())]
            # A slice at a time, so that the ids aren't all held twice.
            for at in range(0, len(places), SLICE):
                part = table.take(places.slice(at, SLICE))
                for name, values in zip(["sequence_id", "offset"], added):
                    part = part.append_column(name, values.slice(at, SLICE))
                yield from part.to_batches()

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    # The random salt of equal seeds spreads repeated rows, and again alike in a repeated task.
    return pieces.repartition("doc_id", "start", F.rand(0)).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")

"""Language identification by cross-parsing texts against labelled ones.

Per language, a suffix automaton of a small labelled sample recognises every
string that occurs in it. A text is parsed greedily into the longest phrases the
sample knows; the language whose sample needs the fewest phrases per letter wins.
Texts are walked in short segments side by side, so one array operation advances
thousands of them by a letter.
"""

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.corpus import add_from_texts, read_table

UNDETERMINED = "und"
# The labelled sample: whole texts of moderate length, so many per language.
SAMPLE_TEXTS = 32
SAMPLE_CHARS = (200, 1200)
# Symbols of the automata: a gap between words, letters, and the end of a segment.
SYMBOLS = 64
GAP, END = 0, SYMBOLS - 1
SEGMENT = 256


class Alphabet:
    """Numbers letters by frequency; letters beyond the table share numbers."""

    def __init__(self, texts: list[str]):
        counts = Counter(c for text in texts for c in unicodedata.normalize("NFC", text).lower() if c.isalpha())
        ranked = sorted(counts, key=lambda c: (-counts[c], c))
        number = {c: 1 + i % (END - 1) for i, c in enumerate(ranked)}
        self.table = np.zeros(0x110000, np.uint8)
        for code in range(len(self.table)):
            c = chr(code)
            if c.isalpha():
                self.table[code] = number.get(c.lower(), 1 + code % (END - 1))

    def symbols(self, text: str) -> np.ndarray:
        """The letters of a text, with one gap wherever others stand between them."""
        raw = unicodedata.normalize("NFC", text).encode("utf-32-le", "surrogatepass")
        found = self.table[np.frombuffer(raw, "<u4")]
        keep = found != GAP
        keep[1:] |= found[:-1] != GAP
        return found[keep]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that knows every part of ``symbols``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                # Split the target: strings that also end here get a state of their own.
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
        last = new
    return moves


def parsing_table(symbols: list[int]) -> np.ndarray:
    """Steps of the greedy parse: at state * SYMBOLS + symbol, the next state's row
    and, in the two lowest bits, the phrases that this step ends."""
    moves = suffix_automaton(symbols)
    start = np.full(SYMBOLS, 1, np.int32)  # an unknown letter is a phrase by itself
    for c, state in moves[0].items():
        start[c] = state * SYMBOLS << 2
    table = np.tile(start + 1, (len(moves), 1))
    table[0] = start
    for state, known in enumerate(moves):
        for c, following in known.items():
            table[state, c] = following * SYMBOLS << 2
    table[1:, END] = 1
    table[0, END] = 0
    return table.ravel()


class LanguageModel:
    """Parses texts against the samples of all languages."""

    def __init__(self, sample: tuple[tuple[str, tuple[str, ...]], ...]):
        self.languages = [lang for lang, _ in sample]
        self.alphabet = Alphabet([text for _, texts in sample for text in texts])
        self.tables = []
        for _, texts in sample:
            joined: list[int] = []
            for text in texts:
                joined += [*self.alphabet.symbols(text).tolist(), END]
            self.tables.append(parsing_table(joined))

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text by language, and the letters of each text."""
        symbols = [self.alphabet.symbols(text) for text in texts]
        letters = np.array([np.count_nonzero(s) for s in symbols])
        parts = [-(-len(s) // SEGMENT) for s in symbols]
        grid = np.full((sum(parts), SEGMENT + 1), END, np.int32)
        row = 0
        for s, n in zip(symbols, parts):
            full = len(s) // SEGMENT
            grid[row : row + full, :SEGMENT] = s[: full * SEGMENT].reshape(full, SEGMENT)
            if n > full:
                grid[row + full, : len(s) - full * SEGMENT] = s[full * SEGMENT :]
            row += n
        steps = np.ascontiguousarray(grid.T)
        owner = np.repeat(np.arange(len(texts)), parts)
        counts = np.empty((len(texts), len(self.tables)))
        for i, table in enumerate(self.tables):
            at, ended = np.zeros(len(grid), np.int32), np.zeros(len(grid), np.int32)
            for step in steps:
                found = table.take(at + step)
                ended += found & 3
                at = found >> 2
            counts[:, i] = np.bincount(owner, ended, len(texts))
        return counts, letters

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text, and by what share it beats the runner-up."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        counts, letters = self.phrases(texts)
        best = counts.argmin(1)
        ranked = np.sort(np.column_stack([counts, np.full(len(texts), np.inf)]), 1)
        rivals = np.where(np.isfinite(ranked[:, 1]), ranked[:, 1], np.maximum(letters, 1))
        scores = np.clip(1 - ranked[:, 0] / np.maximum(rivals, 1), 0, 1)
        known = letters > 0
        return (
            [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known)],
            np.where(known, scores, 0.0).tolist(),
        )


def sampled_texts(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """The texts of ``labelled_sample``: ``lang``, ``text`` and its ``place`` in the language.

    Texts are ranked by their hashes first, so that only those picked are moved.
    """
    low, high = SAMPLE_CHARS
    size = F.length("text")
    known = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select(
        "lang", F.when(size.between(low, high), 0).otherwise(size).alias("excess"), F.xxhash64("text").alias("hash"), "text"
    )

    def first(rows: DataFrame, *order: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
        return rows.distinct().withColumn("place", place).where(F.col("place") <= texts)

    keys = ["lang", "excess", "hash"]
    # At most as many rows as the sample has texts.
    picked = F.broadcast(first(known.select(keys), "excess", "hash").select(keys))
    return first(known.join(picked, keys, "left_semi"), "excess", "hash", "text").select("lang", "text", "place")


def labelled_sample(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> tuple[tuple[str, tuple[str, ...]], ...]:
    """At most ``texts`` whole texts per language, picked by hash, sorted by language.

    Texts of moderate length are preferred; a language without such texts takes
    part with its shortest ones.
    """
    sample: dict[str, list[str]] = {}
    for row in sampled_texts(labelled, texts).orderBy("lang", "place").collect():
        sample.setdefault(row.lang, []).append(row.text)
    return tuple((lang, tuple(found)) for lang, found in sample.items())


def identify_languages(docs: DataFrame, sample: tuple[tuple[str, tuple[str, ...]], ...]) -> DataFrame:
    """Every document's language by its text alone: all columns, ``lang_pred`` and ``score``.

    ``sample`` comes from ``labelled_sample``. A null text, or one without a
    letter, is ``und`` with score 0, and so is every text if the sample is empty.
    Ties go to the language first in the alphabet. Columns of ``docs`` named
    ``lang_pred`` or ``score`` are replaced.
    """
    def prepare():
        # Built anew by each task, so that idle workers don't keep its tables.
        model = LanguageModel(sample)
        return lambda texts: model.predict([text or "" for text in texts])

    return add_from_texts(docs, {"lang_pred": pa.string(), "score": pa.float64()}, prepare, keep_text=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all documents; a quarter of them is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    sample = labelled_sample(docs.where(~held_out))
    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    return identify_languages(texts, sample).drop("text")

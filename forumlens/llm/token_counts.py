"""Token counts of whole texts by a transducer compiled from the merge rules.

The tokenizer is compiled, as texts call for it, into a deterministic transducer
over bytes. A state is what of a word may still join a later token; a transition
carries the number of tokens that it settles, so counting never builds the tokens.

A long text is cut into chunks that are summed up apart. A chunk's map says what
it does to whatever came before: the text up to its first certain token border
joins the tail of its predecessor, the tokens between its borders are a constant,
and the text after its last border is its own tail. Composing such maps is
associative, so they are combined pairwise in rounds, as a parallel scan does.
"""

import json
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.corpus import add_from_texts, read_table, tokenizer_file
from forumlens.llm.merges import Merges, byte_symbols

TOKEN_LIMIT = 512
# Code points of a chunk.
CHUNK = 16_384
# States and words a worker keeps; with more than that it starts afresh.
KEPT_STATES = 300_000
KEPT_WORDS = 500_000
# How byte-level tokenizers cut a text into words, each with the blank before it.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(
    r"\s", r"\p{White_Space}"
).replace(r"\S", r"\P{White_Space}")


class Transducer:
    """Counts the tokens of a word, state by state.

    A state holds the end of the word that begins some vocabulary token, and for
    each place in it the token that ends there with the tokens up to that place.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first, which is that of an empty word."""
        self.keys = {("", ("",), (0,)): 0}
        self.states = [("", ("",), (0,))]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        open_text, last, counts = self.states[state]
        text = open_text + symbol
        for start in range(len(text)):
            token = text[start:]
            if token in self.merges.vocabulary and self.merges.stand_together(last[start], token):
                last, counts = (*last, token), (*counts, counts[start] + 1)
                break
        else:
            raise ValueError(f"the vocabulary lacks the symbol {symbol!r}")
        settled = 0
        while settled < len(text) and text[settled:] not in self.merges.beginnings:
            settled += 1
        emitted = counts[settled]
        key = (text[settled:], last[settled:], tuple(c - emitted for c in counts[settled:]))
        following = self.keys.setdefault(key, len(self.states))
        if following == len(self.states):
            self.states.append(key)
            self.moves.append({})
        self.moves[state][symbol] = (following, emitted)
        return following, emitted

    def count(self, word: str) -> int:
        """The number of tokens of a word given in byte symbols."""
        if len(self.states) > KEPT_STATES:
            self.reset()
        state = total = 0
        for symbol in word:
            state, emitted = self.moves[state].get(symbol) or self._compile(state, symbol)
            total += emitted
        return total + self.states[state][2][-1]


class ChunkMap(NamedTuple):
    """What a chunk does to the text before it; ``tokens`` is None without a border."""

    head: str
    tokens: int | None
    tail: str


class TokenCounter:
    """Counts tokens as a byte-level tokenizer file of the ``tokenizers`` library does."""

    def __init__(self, path: str, chunk: int = CHUNK):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        before = spec.get("pre_tokenizer") or {}
        if (
            spec["model"]["type"] != "BPE"
            or spec.get("normalizer")
            or before.get("type") != "ByteLevel"
            or before.get("add_prefix_space")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        self.chunk = chunk
        self.transducer = Transducer(Merges(spec["model"]))
        self.aliases = dict(enumerate(byte_symbols()))
        self.words = regex.compile(WORDS)
        self.special = {t["content"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # A single blank between two words always begins a token.
        self.border = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
        self.last_border = regex.compile(r"(?r)(?<=\P{White_Space}) (?=\P{White_Space})")
        self.known: dict[str, int] = {}

    def _count(self, text: str) -> int:
        """Tokens of a text that begins and ends at a token border."""
        if any(x in text for x in self.special):
            return sum(1 if part in self.special else self._count(part) for part in self.specials.split(text))
        words = self.words.findall(text)
        counts = list(map(self.known.get, words))
        if None in counts:
            if len(self.known) > KEPT_WORDS:
                self.known = {}
            for i, n in enumerate(counts):
                if n is None:
                    symbols = words[i].encode().decode("latin-1").translate(self.aliases)
                    counts[i] = self.known[words[i]] = self.transducer.count(symbols)
        return sum(counts)

    def chunk_map(self, chunk: str) -> ChunkMap:
        """The map of one chunk, whatever stands before it."""
        first = self.border.search(chunk)
        if first is None:
            return ChunkMap(chunk, None, "")
        first, last = first.start(), self.last_border.search(chunk).start()
        return ChunkMap(chunk[:first], self._count(chunk[first:last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks that follow each other."""
        if a.tokens is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self._count(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        maps = [self.chunk_map(text[at : at + self.chunk]) for at in range(0, len(text), self.chunk)]
        while len(maps) > 1:
            pairs = zip(maps[::2], maps[1::2])
            maps = [self.compose(a, b) for a, b in pairs] + maps[len(maps) // 2 * 2 :]
        return sum(self._count(m.head) + (m.tokens or 0) + self._count(m.tail) for m in maps)


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, made once per process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of every text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``over_limit`` says whether a text has more than ``limit`` tokens. A null or
    empty text has none; repeated rows each give a row; other columns are ignored.
    """
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))

    def prepare():
        tokens = counter(path)
        return lambda texts: [[tokens.count(text or "") for text in texts]]

    counted = add_from_texts(sized, {"n_tokens": pa.int64()}, prepare)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))

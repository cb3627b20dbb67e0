"""Byte-pair encoding of whole texts by walking a trie of their distinct words.

A byte-pair encoding has a helpful property: the tokens of a word's prefix are
settled by that prefix alone, and the last token of a longer prefix follows from
the last tokens of the shorter ones. So the distinct words of a batch are laid
out as a trie, and one depth-first walk hands each node the states of those above.
Every shared prefix is encoded once, however many words begin with it.

The encoder takes tokenizer files of the ``tokenizers`` library whose model is a
BPE with an end-of-word suffix and whose words come from one splitting pattern.
"""

import json
import re
import unicodedata
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from forumlens.llm.corpus import add_from_texts, read_table, tokenizer_file
from forumlens.llm.merges import Merges, byte_symbols
from forumlens.llm.piece_store import PieceStore, lower_each

# Documents encoded at a time.
SLICE = 4000


class WordBpe:
    """Encodes and decodes texts as one tokenizer file defines it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        split, byte_level = self._steps(spec.get("pre_tokenizer"), "pretokenizers")
        normalizers = [x["type"] for x in self._steps(spec.get("normalizer"), "normalizers")]
        if (
            model["type"] != "BPE"
            or not model.get("end_of_word_suffix")
            or (split["type"], split["invert"], byte_level["type"]) != ("Split", True, "ByteLevel")
            or normalizers != ["NFC", "Replace", "Lowercase"]
            or spec.get("decoder") is not None
        ):
            raise ValueError(f"{path} is not a lower-casing word BPE with an end-of-word suffix")
        self.merges = Merges(model)
        self.vocabulary = self.merges.vocabulary
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.empty(1 + max([*self.vocabulary.values(), *self.special.values()]), dtype=object)
        for token, i in (self.vocabulary | self.special).items():
            self.tokens[i] = token
        # The library's \s is the White_Space property; this module's \s has more.
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.aliases = dict(enumerate(byte_symbols()))

    @staticmethod
    def _steps(part: dict | None, key: str) -> list[dict]:
        return part[key] if part and part["type"] == "Sequence" else [part or {"type": None}]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word, as little-endian unsigned 32-bit integers.

        Sorted words are a trie laid out depth first: what a word shares with the
        one before it is the path down to where the two branch.
        """
        found = {}
        # The path to the node in hand: for each prefix its last token, where that
        # token begins, and where the earliest token that could still grow begins.
        above: list[tuple[str, int, int]] = [("", 0, 0)]
        path = ""
        for symbols, word in sorted((w.encode().decode("latin-1").translate(self.aliases), w) for w in words):
            shared, most = 0, min(len(symbols) - 1, len(path))
            while shared < most and symbols[shared] == path[shared]:
                shared += 1
            del above[shared + 1 :]
            path = symbols[:-1]
            for end in range(shared + 1, len(symbols)):
                above.append(self._last_token(symbols, end, above))
            symbols += self.merges.suffix
            token, start, _ = self._last_token(symbols, len(symbols), above)
            ids = [self.vocabulary[token]]
            while start:
                token, start, _ = above[start]
                ids.append(self.vocabulary[token])
            found[word] = np.array(ids[::-1], "<u4").tobytes()
        return found

    def _last_token(self, symbols: str, end: int, above: list[tuple[str, int, int]]) -> tuple[str, int, int]:
        first = above[-1][2]
        while symbols[first:end] not in self.merges.beginnings:
            first += 1
        for start in range(first, len(above)):
            token = symbols[start:end]
            if token in self.vocabulary and self.merges.stand_together(above[start][0], token):
                return token, start, first
        raise ValueError(f"the vocabulary lacks the last symbol of {symbols[:end]!r}")

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        # Strings of special tokens stand by themselves wherever they occur.
        words = [
            [
                word
                for part in (self.specials.split(text) if "<" in text else [text])
                for word in (
                    [part]
                    if part in self.special
                    else self.words.findall(lower_each(unicodedata.normalize("NFC", part)))
                )
            ]
            for text in texts
        ]
        ids = self.encode_words({w for found in words for w in found}.difference(self.special))
        ids |= {special: i.to_bytes(4, "little") for special, i in self.special.items()}
        return [b"".join([ids[w] for w in found]) for found in words]

    def decode(self, ids: bytes) -> str:
        """The text of ids; without a decoder the library joins tokens by blanks."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def encoder(path: str) -> tuple[WordBpe, PieceStore]:
    """The encoder of a tokenizer file and its store, made once per process."""
    bpe = WordBpe(path)
    return bpe, PieceStore(bpe.encode, list(bpe.special))


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Every text's token ids and the text they decode to, one row per input row.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``. A null text counts as empty; an empty text has no ids and
    decodes to an empty text. Repeated rows each give a row, and other columns
    are ignored.
    """
    def prepare():
        bpe, store = encoder(path)

        def encode(texts: list[str | None]) -> tuple[list[bytes], list[str]]:
            ids = store.encode_batch([text or "" for text in texts])
            return ids, [bpe.decode(x) for x in ids]

        return encode

    fields = {"ids": pa.binary(), "decoded": pa.string()}
    return add_from_texts(docs.select("doc_id", "text"), fields, prepare, SLICE)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and decoded texts."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.selectExpr(
        "doc_id",
        "CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )

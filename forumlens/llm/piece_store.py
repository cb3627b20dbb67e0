"""Encoding texts through a store of the pieces already encoded.

Most words of a text were seen before. For a tokenizer that lower-cases and
drops white space, a text's ids are those of its pieces in order, so each worker
keeps the ids of pieces and hands only new ones to the tokenizer.
"""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces a worker keeps, none of them longer than so many characters.
KEPT_PIECES = 500_000
LONGEST_KEPT = 100


def lower_each(text: str) -> str:
    """Lower-case character by character, as tokenizers do.

    str.lower() alone picks the form of a capital sigma by its neighbours.
    """
    return text.replace("Σ", "σ").lower()


class PieceStore:
    """Ids of whole texts from the ids of their pieces.

    ``encode`` returns the ids of each given text as little-endian unsigned
    32-bit integers. ``special`` lists strings with a meaning to the tokenizer;
    texts that hold one go to ``encode`` whole.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: Sequence[str]):
        self.encode = encode
        # str.split() also cuts at four control characters that aren't white space.
        self.whole = ["\x1c", "\x1d", "\x1e", "\x1f", *special]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _spaced(self, text: str) -> str | None:
        """The pieces of a text with a blank between them; None if it must stay whole."""
        if any(x in text for x in self.whole):
            return None
        if text.isascii():
            lower = text.lower()
        else:
            lower = lower_each(unicodedata.normalize("NFC", text))
            if not unicodedata.is_normalized("NFC", lower):
                return None
        return " ".join(lower.split())

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces; new ones are encoded and kept."""
        missing = [piece for piece in pieces if piece not in self.known]
        new = [piece for piece in missing if piece not in self.older]
        self.known.update((piece, self.older[piece]) for piece in missing if piece in self.older)
        self.known.update(zip(new, self.encode(new)))
        ids = [self.known[piece] for piece in pieces]
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del self.known[piece]
        if len(self.known) > KEPT_PIECES // 2:
            # What is still in use comes back from there.
            self.older, self.known = self.known, {}
        return ids

    def encode_batch(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        distinct = list(set(texts))
        split = pc.split_pattern(pa.array(map(self._spaced, distinct), pa.string()), " ")
        pieces = split.flatten().dictionary_encode()
        ids = self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())

        # Lay the ids of all pieces one after the other, without a step of Python for each.
        known = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        firsts = np.cumsum(sizes) - sizes
        places = pieces.indices.to_numpy()
        lengths = sizes[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        laid = known[np.arange(ends[-1]) + np.repeat(firsts[places] - ends[:-1], lengths)].tobytes()

        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        found = {text: laid[start:end] for text, start, end in zip(distinct, bounds, bounds[1:])}
        whole = [text for text, unsplit in zip(distinct, split.is_null().to_pylist()) if unsplit]
        found |= zip(whole, self.encode(whole))
        return [found[text] for text in texts]

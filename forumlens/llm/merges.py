"""What the merge rules of a byte-pair encoding say about neighbouring tokens."""

from functools import lru_cache


def byte_symbols() -> list[str]:
    """The printable character that byte-level tokenizers write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 upwards in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """Merge rules of one vocabulary. ``suffix`` marks the last symbol of a word, if any."""

    def __init__(self, model: dict):
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.made = {a + b: (a, b, rank) for (a, b), rank in reversed(self.ranks.items())}
        self.beginnings = {token[:end] for token in self.vocabulary for end in range(1, len(token) + 1)}
        self.edges: dict[str, tuple | None] = {}
        self.stand_together = lru_cache(maxsize=1 << 18)(self._stand_together)

    def _merge(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair encoding: join the best-ranked neighbours, leftmost first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if self.suffix and token.endswith(self.suffix):
            stem = token[: -len(self.suffix)]
            return [*stem[:-1], stem[-1] + self.suffix]
        return list(token)

    def _edges(self, token: str) -> tuple | None:
        """What stands at a token's right and left edge while it is being merged.

        Each entry is (part, rank that made it, rank that used it up). None if
        the vocabulary lists the token but its symbols merge into others.
        """
        if token not in self.edges:
            sides = None
            if token in self.vocabulary and self._merge(self._symbols(token)) == [token]:
                sides = ([], [])
                for side, inner in zip(sides, (1, 0)):
                    part, used = token, len(self.ranks)
                    while part in self.made:
                        parts = self.made[part]
                        side.append((part, parts[2], used))
                        part, used = parts[inner], parts[2]
                    side.append((part, -1, used))
            self.edges[token] = sides
        return self.edges[token]

    def _stand_together(self, left: str, right: str) -> bool:
        """Whether the encoding of left + right is just these two tokens.

        Merges run in rank order, leftmost first. The border falls if two parts
        that touch it can merge while both still stand there. ``left`` is empty
        at the start of a word.
        """
        sides = self._edges(right)
        if not left or not sides:
            return bool(sides)
        for a, made_a, used_a in self._edges(left)[0]:
            for b, made_b, used_b in sides[1]:
                rank = self.ranks.get((a, b))
                if rank is not None and made_a < rank < used_a and made_b < rank <= used_b:
                    return False
        return True

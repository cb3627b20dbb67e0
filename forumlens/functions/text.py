"""Column expressions over post bodies: vocabulary terms and links.

Everything here is a native expression (no Python per row), so the text work
stays inside whole-stage code generation next to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link values the strict rule accepts: letters, digits and '_' '.' ':' '/'.
STRICT_LINK = r'href="([0-9a-zA-Z_.:/]*)"'
# Any double-quoted link value.
LENIENT_LINK = r'href="([^"]*)"'
# Host between 'http' + any number of 's' + '://' and the next '/'; unanchored.
STRICT_DOMAIN = r"https*://([a-zA-Z0-9.]+)/"
# Host of an http(s) URL in any case, after optional user info, up to / : ? # or the end.
LENIENT_HOST = r"^(?i:https?)://(?:[^/?#]*@)?([^/:?#]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def term_flag(body, term: str) -> Column:
    """True when ``term`` occurs in the body as a literal, case-sensitive substring.

    A NULL body mentions nothing, so the flag is never NULL. ``contains`` is
    a byte search; it never counts characters as ``instr`` would.
    """
    return F.coalesce(_col(body).contains(term), F.lit(False))


def mentioned_terms(body, vocabulary: Sequence[str]) -> Column:
    """Terms of the vocabulary found in the body, once each, in vocabulary order.

    The result is an empty array, never NULL, when nothing matches.
    """
    terms = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    return F.filter(terms, lambda term: F.coalesce(F.contains(_col(body), term), F.lit(False)))


def extract_links(body, strict: bool = True) -> Column:
    """All double-quoted ``href`` values in body order, repeats kept.

    The strict rule skips a whole value holding any character outside letters,
    digits and ``_ . : /``; the lenient rule accepts any characters. A NULL
    body gives an empty array.
    """
    pattern = STRICT_LINK if strict else LENIENT_LINK
    return F.regexp_extract_all(F.coalesce(_col(body), F.lit("")), F.lit(pattern), 1)


def link_domain(url) -> Column:
    """Host of the first ``http(s)://host/`` in the URL, case kept; empty on a miss."""
    return F.regexp_extract(_col(url), STRICT_DOMAIN, 1)


def lenient_host(url) -> Column:
    """Lower-cased host of an http(s) URL; empty when the URL has none."""
    return F.lower(F.regexp_extract(_col(url), LENIENT_HOST, 1))

"""Column-level building blocks: typing raw text and reading post bodies."""

from forumlens.functions.cleaning import (
    MISSING_MARKER,
    day_first_date,
    day_first_literal,
    exact_time,
    is_missing_marker,
    iso_date,
    lenient_id,
)
from forumlens.functions.text import (
    extract_links,
    lenient_host,
    link_domain,
    mentioned_terms,
    term_flag,
)

__all__ = [
    "MISSING_MARKER",
    "day_first_date",
    "day_first_literal",
    "exact_time",
    "extract_links",
    "is_missing_marker",
    "iso_date",
    "lenient_host",
    "lenient_id",
    "link_domain",
    "mentioned_terms",
    "term_flag",
]

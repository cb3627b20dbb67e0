"""Column expressions that type raw text fields.

All of them are native Spark expressions, safe under ANSI mode: a value that
cannot be read becomes NULL instead of failing the job.
"""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the export writes for a deleted owner or an open question.
MISSING_MARKER = "NA"

# Optionally signed decimal integer with surrounding white space.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# The run of digits and dashes that ends right before the first 'T'.
_DATE_BEFORE_T = r"([0-9-]+)T"
_EXACT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_FIRST = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_id(c) -> Column:
    """Read a user id written as text; NULL unless it is a whole 64-bit integer.

    Padding is ignored; decimals (``12.0``), letters, ``NA``, empty text and
    values outside the 64-bit range give NULL.
    """
    c = _col(c)
    # The cast itself drops the padding the pattern allows.
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("long"))


def iso_date(c) -> Column:
    """The calendar date written as ``yyyy-MM-dd`` right before the first 'T'.

    Time of day and offset are ignored (no zone shift). Text without that
    shape, and impossible days such as Feb 30, give NULL.
    """
    run = F.regexp_extract(_col(c), _DATE_BEFORE_T, 1)
    return F.when(run.rlike(_ISO_DAY), F.try_to_date(run, "yyyy-MM-dd"))


def day_first_date(c) -> Column:
    """Parse a whole ``dd-MM-yyyy`` text, else a whole ``yyyy-MM-dd`` text.

    Anything else (padding, slashes, impossible days, NULL) gives NULL.
    """
    c = _col(c)
    return (
        F.when(c.rlike(_DAY_FIRST), F.try_to_date(c, "dd-MM-yyyy"))
        .when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))
    )


def is_missing_marker(c) -> Column:
    """True where the raw field is exactly the missing marker (case-sensitive)."""
    return F.coalesce(_col(c) == F.lit(MISSING_MARKER), F.lit(False))


def day_first_literal(text: str):
    """Parse a day-first bound given as a parameter; raise on a bad bound."""
    for shape, fmt in ((_DAY_FIRST, "%d-%m-%Y"), (_ISO_DAY, "%Y-%m-%d")):
        if isinstance(text, str) and re.match(shape, text):
            try:
                return datetime.datetime.strptime(text, fmt).date()
            except ValueError:
                break
    raise ValueError(f"not a dd-MM-yyyy or yyyy-MM-dd date: {text!r}")


def exact_time(c) -> Column:
    """The moment written as ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or an offset, which counts.

    Up to six digits of a second may follow. Any other text, or an impossible time,
    gives NULL.
    """
    return F.when(_col(c).rlike(_EXACT_TIME), _col(c).try_cast("timestamp"))

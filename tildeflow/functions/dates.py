"""Strict month-day-year listing dates such as 'Oct 7, 2014'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tildeflow.functions.text import UNICODE_WHITESPACE

_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in UNICODE_WHITESPACE) + "]"

# After whitespace runs become one space: a three-letter month, a day of one or
# two digits, a comma, and a four-digit year that is not 0000, nothing else.
_STRICT_SHAPE = r"^[A-Za-z]{3} [0-9]{1,2}, (?!0000)[0-9]{4}\z"
_FORMAT = "MMM d, yyyy"


def parse_listing_date(c: Column | str) -> Column:
    """Parse listing date text to a date, or null when it is not strictly 'Mon d, yyyy'.

    Month abbreviations match in any case; runs of whitespace count as one;
    impossible days ('Feb 30') give null, as do ISO text, full month names,
    'Sept', a missing space after the comma and trailing text.
    """
    c = F.col(c) if isinstance(c, str) else c
    # Most texts are already in canonical form; only the rest pay for trimming
    # and collapsing whitespace.
    compact = F.regexp_replace(F.btrim(c, F.lit(UNICODE_WHITESPACE)), _WS_CLASS + "+", " ")
    return F.when(c.rlike(_STRICT_SHAPE), F.try_to_date(c, _FORMAT)).otherwise(
        F.when(compact.rlike(_STRICT_SHAPE), F.try_to_date(compact, _FORMAT))
    )

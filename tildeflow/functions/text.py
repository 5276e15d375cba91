"""Text cleaning, key padding, flags, file-name rules and search text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, LF, VT, FF, CR, space,
# NEL, no-break space, ogham space mark, the spaces U+2000 to U+200A, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.  Conformed fields lose these at both ends.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Raw lines are stripped of the same set plus the four information separators
# U+001C to U+001F, which text tools also treat as whitespace.
LINE_WHITESPACE = UNICODE_WHITESPACE + "\x1c\x1d\x1e\x1f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_field(c: Column | str) -> Column:
    """Null for null or empty text; otherwise the text without surrounding whitespace.

    Case is kept, and whitespace-only text becomes the empty string.
    """
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")).otherwise(
        F.btrim(c, F.lit(UNICODE_WHITESPACE))
    )


def strip_line(c: Column | str) -> Column:
    """A raw line without surrounding whitespace, information separators included."""
    return F.btrim(_col(c), F.lit(LINE_WHITESPACE))


def pad_key(c: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters; longer text is left unchanged."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), F.lit("0"))


def yes_flag(c: Column | str) -> Column:
    """True only when the text is 'YES' in any case; null and anything else are false."""
    return F.upper(_col(c)).eqNullSafe(F.lit("YES"))


def y_flag(c: Column | str) -> Column:
    """True only when the text is 'Y' in any case; null, 'Yes' and anything else are false."""
    return F.upper(_col(c)).eqNullSafe(F.lit("Y"))


def base_name(path: Column | str) -> Column:
    """The text after the last '/', case kept."""
    return F.element_at(F.split(_col(path), "/"), -1)


def status_hint(name: Column | str) -> Column:
    """Marketing status implied by a product file name.

    A lower-cased name containing 'otc' gives OTC, else one containing 'disc'
    gives DISCN, else RX.
    """
    lowered = F.lower(_col(name))
    return (
        F.when(lowered.contains("otc"), F.lit("OTC"))
        .when(lowered.contains("disc"), F.lit("DISCN"))
        .otherwise(F.lit("RX"))
    )


def search_text(trade_name: Column | str, ingredient: Column | str) -> Column:
    """Trade name, one space, ingredient; null when either is null."""
    return F.concat(_col(trade_name), F.lit(" "), _col(ingredient))

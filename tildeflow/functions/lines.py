"""Decoding landed bytes into lines and splitting delimited lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks: CRLF, CR or LF.
LINE_BREAK = "\r\n|\r|\n"

# One field of a '~'-delimited line: either a double-quoted run (which may hold
# '~' and doubles '"' to escape it) or everything up to the next '~'.  Each field
# is found by the '~' before it; possessive repeats keep long fields off the stack.
_FIELD = r'~("[^"]*+(?:""[^"]*+)*+"|[^~]*+)'


def decode_utf8(content: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def split_lines(text: Column) -> Column:
    """Physical lines of a text, split at CRLF, CR or LF."""
    return F.split(text, LINE_BREAK)


def drop_bom(text: Column) -> Column:
    """Text without a leading byte-order mark."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_fields(line: Column) -> Column:
    """Fields of a '~'-delimited line, quotes respected, each field unquoted.

    A field that starts with '"' runs to its closing quote and may hold '~';
    '""' inside it is one quote.  An empty line has one empty field.  Lines
    without any quote take a plain split, which avoids the regular
    expression and the per-field unquoting.
    """
    raw = F.regexp_extract_all(F.concat(F.lit("~"), line), F.lit(_FIELD), 1)
    raw = F.when(line == "", F.array(F.lit(""))).otherwise(raw)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, "~", -1))

"""Text rules: the two area trims, integer text checks and TSV field quoting.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Java regex class of white space, U+00A0 and the other Unicode spaces included.
WHITESPACE_CLASS = r"[\s\p{Z}\x1c-\x1f\x85]"

INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove every character at or below U+0020 from both ends (tabs, CR, controls)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def trim_spaces(c: Column | str) -> Column:
    """Remove only the space character U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(" "))


def trim_whitespace(c: Column | str) -> Column:
    """Remove all white space, U+00A0 and other Unicode spaces included, from both ends."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def integer_text(c: Column | str) -> Column:
    """True when the text is an optional minus sign followed by ASCII digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def parse_int(c: Column | str) -> Column:
    """Integer text to int; null for other text or values out of range."""
    c = _col(c)
    return F.when(integer_text(c), c.try_cast("int"))


def parse_bigint(c: Column | str) -> Column:
    """Integer text to bigint; null for other text or values out of range."""
    c = _col(c)
    return F.when(integer_text(c), c.try_cast("bigint"))


def quote_tsv_field(c: Column | str) -> Column:
    """Render one report field: null as empty, quoted when it holds a tab, quote or line break."""
    text = _col(c).cast("string")
    needs_quotes = text.rlike('[\t"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))

"""Text column expressions: whitespace stripping, line-break flattening, case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a Unicode-aware strip removes: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_WHITESPACE_RANGES = [
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
]
WHITESPACE = "".join(chr(c) for lo, hi in _WHITESPACE_RANGES for c in range(lo, hi + 1))

LINE_BREAKS = "[\r\n]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def flatten_breaks(c: str | Column) -> Column:
    """Turn each run of CR and LF characters into one space.

    The regular expression only runs on values that hold a line break; a plain byte
    search rules out the rest, which is most long free text.
    """
    c = _col(c)
    has_break = (F.instr(c, "\n") > 0) | (F.instr(c, "\r") > 0)
    return F.when(has_break, F.regexp_replace(c, LINE_BREAKS, " ")).otherwise(c)


def normalize(c: str | Column) -> Column:
    """Flatten line breaks, then strip: the value fits one line and compares cleanly."""
    return strip(flatten_breaks(c))


def fold(c: str | Column) -> Column:
    """Unicode lower case, the comparison case-blind tools use."""
    return F.lower(_col(c))


def match_key(c: str | Column) -> Column:
    """Key for comparisons that ignore case and surrounding whitespace."""
    return F.lower(strip(c))


def contains_pattern(c: str | Column, pattern: str) -> Column:
    """Case-sensitive literal containment that is false, not null, on a null value."""
    return F.coalesce(F.instr(_col(c), pattern) > 0, F.lit(False))


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(_col(c), F.lit(""))

"""Text columns: default filling and white-space word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value given to a missing language or posting client.
UNKNOWN = "Unknown"

# A word is a maximal run of characters that are not white space, where white space is the set
# Python's str.split() uses: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. U+200B (zero-width space) is not white space.
WORD_PATTERN = (
    r"[^\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def normalize_field(col: Column | str, default: str = UNKNOWN) -> Column:
    """Null or empty becomes `default`; anything else is kept exactly (no trimming, case kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def fill_empty(col: Column | str, default: str = UNKNOWN) -> Column:
    """Only the empty string (or a missing field) becomes `default`; a single space stays."""
    return normalize_field(col, default)


# The same white space as single characters, in code-point order.
WHITE_SPACE = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def spaced(text: Column | str) -> Column:
    """The text with every white-space character replaced by a plain space (a character map, no
    regular expression), so that words are the maximal runs of non-space characters."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(c, WHITE_SPACE, " " * len(WHITE_SPACE))


def word_count(text: Column | str) -> Column:
    """Number of white-space separated words; 0 for empty or blank text, null for null text."""
    return F.regexp_count(spaced(text), F.lit("[^ ]+")).cast("long")


def word_bucket(words: Column | str) -> Column:
    """Doubling-scale bucket of a word count: 0 for 0 words, else 1 + floor(log2(words)).

    The bit length of the count's binary form is exactly 1 + floor(log2(n)), with no floating point.
    """
    w = F.col(words) if isinstance(words, str) else words
    return F.when(w == 0, F.lit(0)).otherwise(F.length(F.bin(w))).cast("int")

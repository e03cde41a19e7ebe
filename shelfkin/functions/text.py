"""Tag cleaning and tokenization."""

import sys
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Russian words for "and" and "or", which join tags and carry no meaning.
STOP_WORDS = ("и", "или")
# A token is a run of two or more letters, numbers or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@cache
def digit_pattern() -> str:
    """Return a regex for decimal digits in any script and digit symbols such as ² and ①, but not fractions."""
    digit_chars = (
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if char.isdigit() and not char.isdecimal()
    )
    char_ranges: list[list[str]] = []
    for char in digit_chars:
        if char_ranges and ord(char) == ord(char_ranges[-1][1]) + 1:
            char_ranges[-1][1] = char
        else:
            char_ranges.append([char, char])
    return r"[\p{Nd}" + "".join(f"{first}-{last}" for first, last in char_ranges) + "]"


def clean_tags(tags: Column) -> Column:
    """Lowercase, replace commas with spaces, collapse double spaces in a single pass, then remove digits."""
    normalized = F.replace(F.lower(tags), F.lit(","), F.lit(" "))
    return F.regexp_replace(
        F.replace(normalized, F.lit("  "), F.lit(" ")), digit_pattern(), ""
    )


def tokenize(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Split cleaned text into tokens, preserving order and removing stop words."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    for word in stop_words:
        tokens = F.array_remove(tokens, word)
    return tokens


def strip_white_space(text: Column) -> Column:
    """Trim all Unicode whitespace; Spark's `trim` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))

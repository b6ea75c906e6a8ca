"""Word, character and blank tests on text columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters that are neither Unicode White_Space
# nor the information separators U+001C to U+001F (which Python's str.split
# also treats as white space). With (?U), Java's \s is the White_Space property.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"

# Empty, or only Unicode White_Space characters.
BLANK_PATTERN = r"(?U)^\s*$"


def word_count(text: Column) -> Column:
    """Number of words; null for a null text, 0 for an empty or blank one."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("int")


def distinct_words(*texts: Column) -> Column:
    """The different words of all texts together, A to Z read as a to z; a null text has none."""
    lower = F.translate(F.concat_ws(" ", *texts), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(WORD_PATTERN), F.lit(0)))


def char_count(text: Column) -> Column:
    """Length in Unicode code points; null for a null text."""
    return F.length(text).cast("int")


def is_blank(text: Column) -> Column:
    """True for an empty or all-white-space text, false otherwise, null for null."""
    return F.regexp_like(text, F.lit(BLANK_PATTERN))

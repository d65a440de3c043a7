"""Cleaning expressions for categorical string columns."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, substring, when

UNKNOWN_LEVEL = "Unknown"

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Trimming a character set is slow, so unpadded strings skip it."""
    whitespace = lit(WHITE_SPACE)
    needs_trim = whitespace.contains(substring(text, 1, 1)) | whitespace.contains(
        substring(text, -1, 1)
    )
    return when(needs_trim, btrim(text, whitespace)).otherwise(text)


def clean_category(text: Column) -> Column:
    """Trim a categorical value and replace null with ``Unknown``. Blank values become the empty string."""
    return coalesce(strip_white_space(text), lit(UNKNOWN_LEVEL))


def word_flag(text: Column, word: str) -> Column:
    """Return 1 if the entire string matches the ASCII ``word`` case-insensitively, else 0."""
    return text.rlike(rf"(?i)\A{re.escape(word)}\z").cast("int")


def missing_flag(value: Column) -> Column:
    """Return 1 if the value is null, else 0."""
    return value.isNull().cast("int")

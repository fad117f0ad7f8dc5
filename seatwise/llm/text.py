"""Word splitting shared by the text operators, as Spark column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters that separate words, besides the space itself.
OTHER_BLANKS = "\t\n\x0b\x0c\r"
BLANKS = " " + OTHER_BLANKS
# ASCII characters that are neither a digit nor a lower-case letter.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def blank_separated(text: Column) -> Column:
    """The words of ``text`` between ASCII blanks; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), OTHER_BLANKS, " " * len(OTHER_BLANKS))
    return F.array_remove(F.split(spaced, " "), "")


def plain_words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row.

    Spark inlines a column into a lambda that refers to it and would then
    compute it again for every element; a lambda's own argument is a value.
    """
    return F.element_at(F.transform(F.array(value), body), 1)

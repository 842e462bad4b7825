"""Text helpers that follow Unicode white-space rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character: tabs, line breaks,
# no-break and other wide spaces.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
_ONLY_WHITESPACE = r"(?U)^\s*$"


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(text, _EDGE_WHITESPACE, "")


def is_blank(text: Column) -> Column:
    """True for an empty string or one made only of Unicode white space."""
    return text.rlike(_ONLY_WHITESPACE)


def binary_text(value: Column) -> Column:
    """Bytes read as UTF-8 text; null stays null."""
    return value.cast("string")


def key_text_or_null(key: Column) -> Column:
    """A message key as text, with an empty key read as null."""
    text = key.cast("string")
    return F.when(text != "", text)

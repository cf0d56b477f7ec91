"""Text predicates and clean-ups used by categorisation and ingest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: (?U) makes \s the Unicode White_Space property,
# which covers tabs, line breaks, no-break and em spaces.
_BLANK = r"(?U)\A\s*\z"
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"
_INNER_SPACE = r"(?U)\s+"


def is_blank(text: Column) -> Column:
    """True when NULL or only white space (the empty string included)."""
    return text.isNull() | text.rlike(_BLANK)


def has_content(text: Column) -> Column:
    """True when not NULL and holding a character that is not white space."""
    return text.isNotNull() & ~text.rlike(_BLANK)


def trim_unicode(text: Column) -> Column:
    """Strip Unicode white space from both ends; inner text is unchanged."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def squash_spaces(text: Column) -> Column:
    """Lower-case, trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(trim_unicode(F.lower(text)), _INNER_SPACE, " ")


def lower_contains_any(text: Column, words: list[str]) -> Column:
    """True when the lower-cased text contains any of ``words``; NULL text gives false."""
    low = F.lower(text)
    test = None
    for word in words:
        part = low.contains(F.lit(word))
        test = part if test is None else (test | part)
    return F.coalesce(test, F.lit(False))

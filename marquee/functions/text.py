"""Tokenising and blank-line tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, line feed, carriage return
# and form feed. Vertical tab, no-break space, ideographic space and all other characters
# stay inside tokens; there is no case folding or normalisation.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A blank line is empty or holds only spaces and tabs.
BLANK_PATTERN = r"^[ \t]*\z"


def tokens(value: Column | str) -> Column:
    """Array of the tokens of a line, in order. A blank line gives an empty array."""
    return F.regexp_extract_all(_col(value), F.lit(TOKEN_PATTERN), 0)


def is_blank(value: Column | str) -> Column:
    return _col(value).rlike(BLANK_PATTERN)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

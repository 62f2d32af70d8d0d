"""Delimited lists (genres) and substring matching."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_list(genres: Column | str, sep: str = "|") -> Column:
    """Distinct, non-empty elements of a delimited string, in first-seen order.

    Elements are compared exactly (case and spaces count). A null string gives an empty
    array; a trailing separator adds nothing.
    """
    parts = F.split(F.coalesce(_col(genres), F.lit("")), re.escape(sep), -1)
    return F.array_distinct(F.filter(parts, lambda g: g != F.lit("")))


def element_contains_any(values: Column | str, tags: Sequence[str], sep: str = "|") -> Column:
    """True when some `sep`-element of the string contains one of `tags` (case-sensitive).

    A tag without the separator cannot span two elements, so the test reduces to a plain
    substring test on the whole string, which Parquet scans can push down.
    """
    col = _col(values)
    if not tags:
        return F.lit(False)
    if all(sep not in t for t in tags):
        return _or([col.contains(t) for t in tags])
    parts = F.split(col, re.escape(sep), -1)
    return F.exists(parts, lambda e: _or([e.contains(t) for t in tags]))


def contains_any(value: Column | str, fragments: Sequence[str]) -> Column:
    """True when the value contains at least one fragment literally (no trimming)."""
    if not fragments:
        return F.lit(False)
    col = _col(value)
    return _or([col.contains(f) for f in fragments])


def is_substring_of(text: str, value: Column | str) -> Column:
    """True when the column value occurs inside the given literal text."""
    return F.lit(text).contains(_col(value))


def _or(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

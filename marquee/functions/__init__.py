"""Column expressions shared by the queries. All are built from Spark's built-in functions,
so they run inside whole-stage code generation and never leave the JVM."""

from marquee.functions.text import TOKEN_PATTERN, is_blank, tokens
from marquee.functions.lists import (
    element_contains_any,
    genre_list,
    contains_any,
    is_substring_of,
)
from marquee.functions.formats import two_decimals, month_of, day_of

__all__ = [
    "TOKEN_PATTERN",
    "tokens",
    "is_blank",
    "genre_list",
    "element_contains_any",
    "contains_any",
    "is_substring_of",
    "two_decimals",
    "month_of",
    "day_of",
]

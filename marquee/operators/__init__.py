"""Reusable DataFrame -> DataFrame operators."""

from marquee.operators.current import current_rows
from marquee.operators.ranking import bottom_k, top_k_with_ties
from marquee.operators.joins import restrict_to, lookup
from marquee.operators.aggregates import (
    count_by,
    expand_counts_list,
    mean_by,
    sorted_distinct_list,
    tagged_union,
)

__all__ = [
    "current_rows",
    "top_k_with_ties",
    "bottom_k",
    "restrict_to",
    "lookup",
    "sorted_distinct_list",
    "expand_counts_list",
    "count_by",
    "mean_by",
    "tagged_union",
]

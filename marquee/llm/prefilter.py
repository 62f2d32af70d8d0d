"""A filter that keeps rows from being shuffled for a join that they can't meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEAST_BITS = 1 << 23
_MOST_BITS = 1 << 27
_BITS_PER_ROW = 16


def _marked(rows: DataFrame, wanted: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """`rows` with `_bits`, which is not null where the keys are probably in `wanted`."""
    n_bits = min(_MOST_BITS, max(_LEAST_BITS, 1 << (_BITS_PER_ROW * wanted.count()).bit_length()))
    bit = F.pmod(F.xxhash64(*keys), F.lit(n_bits))
    word, place = F.shiftright(bit, 6), bit.bitwiseAND(63).cast("int")
    words = wanted.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_bits"))
    hit = F.call_function("shiftright", F.col("_bits"), place).bitwiseAND(1) == 1
    # Bounded by _MOST_BITS / 64 rows.
    return rows.join(F.broadcast(words), (word == F.col("_word")) & hit, how)


def probably_in(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The rows whose keys are in `wanted`, and a few others. The filter that all tasks get grows with
    `wanted` up to a fixed number of bits; beyond that, more other rows pass. `wanted` is read twice."""
    return _marked(rows, wanted, keys, "inner").drop("_word", "_bits")


def split_rows(rows: DataFrame, wanted: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """What `probably_in` returns, and all other rows."""
    marked = _marked(rows, wanted, keys, "left")
    return tuple(marked.where(side).drop("_word", "_bits") for side in ("_bits IS NOT NULL", "_bits IS NULL"))

"""Sampling documents so that sources, languages and topics get given shares of the tokens.

Documents are counted in cells, one for each combination of source, language and topic.
Iterative proportional fitting scales the cells' weights until the weighted tokens have the wanted
shares in every dimension at once. The weights, calibrated to the wanted number of tokens, are
the probabilities with which documents are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text_bytes import WordHasher, row_ranges, utf8
from marquee.session import new_folder
from marquee.sources.tables import read_table

TOPIC_BITS = 3
_PROFILE = 64
_BYTES_AT_ONCE = 1 << 18


def _profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text how its words spread over hashed groups, in rows that sum to one, and the
    number of its words."""
    data, offsets = utf8(texts)
    hasher, out = WordHasher(), np.zeros((len(texts), _PROFILE))
    for start, stop in row_ranges(offsets, _BYTES_AT_ONCE):
        own = offsets[start : stop + 1]
        words, first = hasher(data[own[0] : own[-1]], own - own[0])
        row = np.repeat(np.arange(stop - start), np.diff(first))
        cell = row * _PROFILE + (words % np.uint64(_PROFILE)).astype(np.int64)
        out[start:stop] = np.bincount(cell, minlength=(stop - start) * _PROFILE).reshape(-1, _PROFILE)
    words = out.sum(axis=1)
    return out / np.maximum(1, words)[:, None], words.astype(np.int64)


def _sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["lang"].dictionary_encode()
        profiles, code = _profiles(batch["text"])[0], codes.indices.to_numpy()
        for k, lang in enumerate(codes.dictionary.to_pylist()):
            own = profiles[code == k]
            values = pa.array(own.sum(axis=0)), pa.array(np.arange(_PROFILE))
            yield pa.record_batch([pa.array([lang] * _PROFILE), values[1], values[0], pa.array([len(own)] * _PROFILE)], ["lang", "i", "total", "n"])


def with_topic(docs: DataFrame) -> DataFrame:
    """`docs` (text, lang) with columns topic and n_words. Documents whose word use departs from
    the mean of their language in the same directions share a topic, from 0 to 7."""
    lang = F.coalesce("lang", F.lit(""))
    sums = docs.select(lang.alias("lang"), "text").mapInArrow(_sum_profiles, "lang string, i long, total double, n long")
    means = sums.groupBy("lang", "i").agg((F.sum("total") / F.sum("n")).alias("mean")).toPandas()
    table = {k: g.sort_values("i")["mean"].to_numpy() for k, g in means.groupby("lang")}
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("topic int, n_words long")
    def topic(texts: pa.Array, langs: pa.Array) -> pa.Array:
        directions = np.random.default_rng(7).standard_normal((_PROFILE, TOPIC_BITS))
        usual = np.stack([shared.value[x] for x in langs.to_pylist()])
        profiles, words = _profiles(texts)
        numbers = ((profiles - usual) @ directions > 0) @ (1 << np.arange(TOPIC_BITS))
        return pa.StructArray.from_arrays([pa.array(numbers.astype(np.int32)), pa.array(words)], names=["topic", "n_words"])

    described = docs.drop("topic", "n_words").withColumn("_described", topic(F.col("text"), lang))
    return described.select("*", "_described.*").drop("_described")


def tempered_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares (`dimension`, share) between the natural ones (power 1) and equal ones (0)."""
    sizes = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size")).where("size > 0")
    return sizes.join(sizes.agg(F.sum("size").alias("all"))).select(dimension, (F.col("size") / F.col("all")).alias("share"))


def raked_weights(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = 8) -> DataFrame:
    """`cells` with a column weight, such that weight * tokens has the target shares.

    `cells` has a column for each dimension and tokens. A value that its target doesn't list gets
    weight 0. After `sweeps` rounds the last dimension fits exactly and the others closely, unless
    the targets contradict each other."""
    for name, target in targets.items():
        wanted = target.select(F.col(name), F.col("share").alias(f"_{name}"))
        cells = cells.join(wanted, name, "left").fillna(0.0, [f"_{name}"])
    fitted = cells.withColumn("weight", reduce(lambda a, b: a * (b > 0).cast("double"), (F.col(f"_{n}") for n in targets), F.lit(1.0)))
    for _ in range(sweeps):
        for name in targets:
            mass = fitted.groupBy(name).agg(F.sum(F.col("weight") * F.col("tokens")).alias("_mass"))
            scaled = F.when(F.col("_mass") > 0, F.col("weight") * F.col(f"_{name}") / F.col("_mass")).otherwise(0.0)
            fitted = fitted.join(mass, name).withColumn("weight", scaled).drop("_mass")
        fitted = fitted.checkpoint()
    return fitted.drop(*(f"_{n}" for n in targets))


def with_probabilities(weighted: DataFrame, share: float) -> DataFrame:
    """`weighted` with a column probability: in proportion to the weight, at most 1, and such that
    `share` of all tokens is expected to be drawn (all that have a weight, if those are fewer)."""
    factor, before = 0.0, None
    while factor != before:
        before = factor
        full = F.col("weight") * before >= 1
        sums = weighted.agg(
            F.sum("tokens"), F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight") * F.col("tokens")))
        ).first()
        total, taken, rest = (float(x or 0) for x in sums)
        factor = max(before, (share * total - taken) / rest) if rest > 0 else before
    return weighted.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * factor))


def sample_mixture(docs: DataFrame, powers: dict[str, float], share: float = 0.5, seed: int = 17) -> DataFrame:
    """Documents drawn to target shares, with their probability.

    `powers` names columns of `docs` and how far each one's shares keep to the natural ones, see
    `tempered_shares`. `share` is that of the tokens to draw. A null in a dimension is a value of
    its own. Tokens are counted by the column n_words; a document without any counts as one. The
    same document is always drawn again with the same seed. `docs` needs doc_id and n_words."""
    spark = docs.sparkSession
    keys = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in powers}
    tokens = F.greatest(F.lit(1), F.col("n_words"))
    cells = docs.select(*(key.alias(name) for name, key in keys.items()), tokens.alias("tokens"))
    cells = cells.groupBy(*powers).agg(F.sum("tokens").alias("tokens")).checkpoint()
    weighted = raked_weights(cells, {name: tempered_shares(cells, name, power) for name, power in powers.items()})
    # Written, the table has a known size, by which Spark decides how to join it.
    path = new_folder(spark, "mixture")
    with_probabilities(weighted, share).select(*(F.col(n).alias(f"_{n}") for n in powers), "probability").write.parquet(path)
    chances = spark.read.parquet(path)
    drawn = docs.drop("probability").join(chances, [key == F.col(f"_{name}") for name, key in keys.items()])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    return drawn.where(draw < F.col("probability")).drop(*(f"_{n}" for n in powers))


MIXTURE = {"source": 0.5, "lang": 0.7, "topic": 0.0}
"""Sources and languages between their natural and equal shares, topics in equal ones."""


def run_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to a balanced mixture with half of all tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return sample_mixture(with_topic(docs), MIXTURE).drop("text")

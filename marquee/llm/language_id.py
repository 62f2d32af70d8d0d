"""Language identification by prediction by partial matching.

For every language a byte model counts which byte follows each context of up to four bytes.
The code length of a text is the number of bits that such a model needs for it: the longest
known context predicts the next byte, and a byte new to a context costs an escape to the next
shorter one. The language whose model codes the text in the fewest bits is its language.
The counts are frozen after training, so all code lengths are tabulated once and a text is
scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.sampling import sample_by_label
from marquee.llm.text_bytes import KeyTable, utf8
from marquee.sources.tables import read_table

UNDETERMINED = "und"
WIDTH = 5
"""Bytes of the longest gram: four of context and the one that they predict."""

_PIECE = 1 << 20


def _last(n: int) -> np.uint64:
    return np.uint64((1 << (8 * n)) - 1)


def _grams(data: np.ndarray, starts: np.ndarray, begin: int, end: int) -> np.ndarray:
    """For each position from `begin` to `end`, its byte (lowest) and those before it in the
    same text; zeros stand before a text's first byte."""
    out = data[begin:end].astype(np.uint64)
    for back in range(1, WIDTH):
        skip = max(0, back - begin)
        out[skip:] |= data[begin + skip - back : end - back].astype(np.uint64) << np.uint64(8 * back)
    near = starts[np.searchsorted(starts, begin - WIDTH) : np.searchsorted(starts, end)]
    for back in range(WIDTH - 1):
        at = near + back - begin
        out[at[(at >= 0) & (at < end - begin)]] &= _last(back + 1)
    return out


class ByteModels:
    """The tabulated code lengths, in bits, of all languages' models."""

    def __init__(self, languages: list[str], grams: np.ndarray, counts: np.ndarray) -> None:
        """`counts[i, j]`: how often `grams[i]` occurs in texts of `languages[j]`."""
        self.languages = languages
        self.levels: list[tuple[KeyTable, np.ndarray, KeyTable, np.ndarray]] = []
        shorter = None
        for width in range(1, WIDTH + 1):
            keys, group = np.unique(grams & _last(width), return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, group, counts)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                bits = -np.log2(seen / (total + kinds)[of])
            below = 8.0 if shorter is None else shorter[1][shorter[0].find(keys & _last(width - 1))[0]]
            bits = np.where(seen > 0, bits, escape[of] + below).astype(np.float32)
            shorter = KeyTable(keys), bits
            self.levels.append((*shorter, KeyTable(contexts), escape.astype(np.float32)))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for the last byte of each gram."""
        out = np.zeros((len(grams), len(self.languages)), np.float32)
        left = np.arange(len(grams))
        for width in range(WIDTH, 0, -1):
            rows, bits, contexts, escapes = self.levels[width - 1]
            own = grams[left] & _last(width)
            row, found = rows.find(own)
            out[left[found]] += bits[row[found]]
            left, own = left[~found], own[~found]
            if not len(left):
                return out
            row, found = contexts.find(own >> np.uint64(8))
            out[left[found]] += escapes[row[found]]
        out[left] += 8
        return out

    def totals(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text under each language. Long texts are coded in pieces."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[rows]
        for begin in range(0, len(data), _PIECE):
            end = min(begin + _PIECE, len(data))
            bits = self.code_lengths(_grams(data, starts, begin, end))
            first = np.searchsorted(starts, begin, "right") - 1
            last = np.searchsorted(starts, end)
            cuts = np.maximum(starts[first:last], begin) - begin
            out[rows[first:last]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.float64)
        return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch["text"])
        codes = batch["lang"].dictionary_encode()
        language = np.repeat(codes.indices.to_numpy(), np.diff(offsets))
        grams = np.concatenate(
            [
                _grams(data, offsets[:-1], begin, min(begin + _PIECE, len(data)))
                for begin in range(0, len(data), _PIECE)
            ]
            or [np.zeros(0, np.uint64)]
        )
        for code, name in enumerate(codes.dictionary.to_pylist()):
            keys, n = np.unique(grams[language == code], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                names=["lang", "gram", "n"],
            )


def fit_byte_models(labelled: DataFrame, docs_per_language: int = 1000) -> ByteModels | None:
    """Models of every language of `labelled` (doc_id, text, lang).

    Counts come from at most `docs_per_language` whole texts of each language, picked by a
    hash of their ids, so the tables stay the same size however large the corpus is. Rows
    without text or language are left out; None when no row is left.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    texts = sample_by_label(known, "lang", docs_per_language).select("lang", F.lower("text").alias("text"))
    counts = (
        texts.mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    grams, row = np.unique(counts["gram"].to_numpy().view(np.uint64), return_inverse=True)
    table = np.zeros((len(grams), len(languages)))
    table[row, np.searchsorted(languages, counts["lang"].to_numpy(str))] = counts["n"]
    return ByteModels(languages, grams, table)


def predicted_language(spark: SparkSession, models: ByteModels | None, text: Column) -> Column:
    """A struct (lang, score) for each whole text: the language with the shortest code and its
    posterior probability under equal priors. A null text and one without any letter are
    `und` with score 0, as is every text when there are no models."""
    if models is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("lang string, score double")
    def shortest(texts: pa.Array) -> pa.Array:
        models = shared.value
        bits = models.totals(*utf8(texts))
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
        lang = pa.array(np.array(models.languages, object)[best], pa.string())
        return pa.StructArray.from_arrays([lang, pa.array(score)], names=["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), shortest(F.lower(text))).otherwise(unknown)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one.

    `held_out` marks the quarter of documents, by a checksum of the id, whose language the
    models never see; accuracy measured on them is that on new text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = fit_byte_models(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(spark, models, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))

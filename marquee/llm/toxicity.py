"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled as a whole. Training first labels tokens: a word of a toxic document is
toxic when the word, or one of its beginnings, occurs in toxic documents far more often than
chance allows. The random field learns from these tokens which words and beginnings are toxic,
and how toxic words follow one another. Forward-backward then gives every token of a text its
probability of being toxic. The strongest one, the expected number of toxic tokens and their
share of the text make up the document's score, weighed on the labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.crf import Chain
from marquee.llm.sampling import sample_by_label
from marquee.llm.text_bytes import mix
from marquee.sources.tables import read_table

WORD = re.compile(r"\w+")
BEGINNINGS = (3, 4, 5, 6)
_TOKENS_AT_ONCE = 1 << 17
_CHARS_AT_ONCE = 1 << 20
_CACHED_WORDS = 1 << 18


def _features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


class _Weights(dict):
    """Each word's summed feature weights, kept for the next time that the word occurs."""

    def __init__(self, features: dict[str, float], other: float) -> None:
        self.features, self.other = features, other

    def __missing__(self, word: str) -> float:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        get = self.features.get
        self[word] = out = self.other + sum(get(f, 0.0) for f in _features(word))
        return out


class ToxicityModel:
    """A trained random field, and the logistic regression that turns what it finds in a text
    into the text's score."""

    def __init__(self, texts: list[str], toxic: np.ndarray, sweeps: int = 40) -> None:
        vocabulary: dict[str, int] = {}
        numbered = [
            np.array([vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall(t.lower())], np.int32) for t in texts
        ]
        lengths = np.array([len(doc) for doc in numbered], np.int64)
        tokens = np.concatenate([np.zeros(0, np.int32), *numbered])
        del numbered
        names: dict[str, int] = {}
        listed = [[names.setdefault(f, len(names)) for f in _features(w)] for w in vocabulary]
        feature = np.array([f for fs in listed for f in fs], np.int64)
        word = np.repeat(np.arange(len(listed)), [len(fs) for fs in listed])
        doc = np.repeat(np.arange(len(texts)), lengths)

        evident = _evident(tokens, doc, feature, word, toxic, len(names))
        labels = (evident[tokens] & toxic[doc]).astype(float)
        first = np.zeros(len(tokens), bool)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True

        self.chain = Chain()
        weights, self.other = np.zeros(len(names)), -3.0
        if len(tokens):
            cuts = np.cumsum([lengths[rows].sum() for rows in _grouped(lengths)])
            weights = self._train(tokens, first, labels, feature, word, len(names), len(vocabulary), sweeps, cuts)
        kept = np.flatnonzero(np.abs(weights) > 1e-3)
        spelled = list(names)
        self.features = {spelled[i]: float(weights[i]) for i in kept}
        self.curve = np.array([-3.0, 1.0, 0.0, 0.0])
        del vocabulary, names, listed, spelled, tokens, doc, labels, first
        self._calibrate(np.concatenate([np.zeros((0, 4)), *(found for _, found, _ in self._read(texts))]), toxic)

    def _train(self, tokens, first, labels, feature, word, n_features, n_words, sweeps, cuts) -> np.ndarray:
        """Gradient ascent on the likelihood of the token labels, a step size for each weight.
        `cuts` are the ends of the groups of whole texts that the chain takes at a time."""
        labels_in_moves = np.zeros((2, 2))
        state = labels.astype(int)
        np.add.at(labels_in_moves, (state[:-1][~first[1:]], state[1:][~first[1:]]), 1)
        labels_at_start = np.bincount(state[first], minlength=2)
        weights = np.zeros(n_features)
        past = [np.full(n_features, 4.0), np.full((2, 2), 4.0), np.full(2, 4.0), 4.0]
        for _ in range(sweeps):
            of_word = self.other + np.bincount(word, weights[feature], minlength=n_words)
            by_word, moves, start = np.zeros(n_words), np.zeros((2, 2)), np.zeros(2)
            for a, b in zip([0, *cuts[:-1]], cuts):
                marginal, group_moves, group_start = self.chain.expected_moves(of_word[tokens[a:b]], first[a:b])
                by_word += np.bincount(tokens[a:b], labels[a:b] - marginal, minlength=n_words)
                moves += group_moves
                start += group_start
            slopes = [
                np.bincount(feature, by_word[word], minlength=n_features) - 0.01 * weights,
                labels_in_moves - moves - 0.01 * self.chain.moves,
                labels_at_start - start - 0.01 * self.chain.start,
                by_word.sum() - 0.01 * self.other,
            ]
            past = [p + s * s for p, s in zip(past, slopes)]
            steps = [0.5 * s / np.sqrt(p) for p, s in zip(past, slopes)]
            weights += steps[0]
            self.chain.moves += steps[1]
            self.chain.start += steps[2]
            self.other += steps[3]
        return weights

    def _tagged(self, docs: list[list[str]]) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each text a row of one, the log-odds of its most toxic token and the logarithms
        of the expected number and share of toxic tokens; and the places of the toxic ones."""
        known = _Weights(self.features, self.other)
        found, places = np.tile([1.0, -7.0, -4.0, -7.0], (len(docs), 1)), [np.zeros(0, np.int64)] * len(docs)
        for rows in _grouped([len(d) for d in docs]):
            lengths = np.array([len(docs[i]) for i in rows])
            weights = np.fromiter((known[w] for i in rows for w in docs[i]), float, lengths.sum())
            starts = np.cumsum(lengths) - lengths
            first = np.zeros(len(weights), bool)
            first[starts] = True
            p = np.clip(self.chain.marginals(weights, first), 1e-3, 1 - 1e-3)
            top, total = np.maximum.reduceat(p, starts), np.add.reduceat(np.where(p > 0.05, p, 0), starts)
            found[rows, 1:] = np.log([top / (1 - top), total + 0.02, total / lengths + 1e-3]).T
            at = np.flatnonzero(p >= 0.5)
            owner = np.searchsorted(starts, at, "right") - 1
            for k in np.unique(owner):
                places[rows[k]] = at[owner == k] - starts[k]
        return found, places

    def _calibrate(self, rows: np.ndarray, y: np.ndarray) -> None:
        """Logistic regression of the labels, both of which weigh the same."""
        if y.all() or not y.any():
            return
        weight = np.where(y, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        b = np.zeros(rows.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(rows @ b, -30, 30)))
            slope = rows.T @ (weight * (y - p)) - 0.1 * b
            b = b + np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(b)), slope)
        if np.isfinite(b).all():
            self.curve = b

    def _read(self, texts: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray, list[np.ndarray]]]:
        """Texts in groups of bounded size, with what `_tagged` finds in them."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= _CHARS_AT_ONCE:
                yield waiting, *self._tagged([WORD.findall(t.lower()) for t in waiting])
                waiting, size = [], 0
        if waiting:
            yield waiting, *self._tagged([WORD.findall(t.lower()) for t in waiting])

    def __call__(self, texts: Iterable[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Scores of whole texts, and the character spans of their toxic tokens."""
        scores, spans = [np.zeros(0)], []
        for group, found, places in self._read(texts):
            scores.append(1 / (1 + np.exp(-np.clip(found @ self.curve, -30, 30))))
            spans.extend(_offsets(t, at) if len(at) else [] for t, at in zip(group, places))
        return np.concatenate(scores), spans


def _evident(tokens, doc, feature, word, toxic, n_features) -> np.ndarray:
    """For each word, whether it or a beginning of it marks toxic documents beyond chance.

    What counts is between how many different pairs of neighbours it stands in toxic and in
    other documents, so that copies of one document count once."""
    if not len(tokens):
        return np.zeros(0, bool)
    n_words = tokens.max() + 1
    place = mix(mix(np.roll(tokens, 1).astype(np.uint64)) + np.roll(tokens, -1).astype(np.uint64))
    place = mix(place + tokens.astype(np.uint64)) ^ toxic[doc].astype(np.uint64)
    once = np.unique(place, return_index=True)[1]
    places = tokens[once], toxic[doc[once]]
    ends = np.searchsorted(word, np.arange(n_words + 1))
    per_word = [np.bincount(places[0][places[1] == label], minlength=n_words) for label in (1, 0)]
    a, b = (np.bincount(feature, n[word], minlength=n_features) for n in per_word)
    own = per_word[0] * per_word[1].sum() > per_word[1] * per_word[0].sum()
    share = a[feature[ends[:-1]]].sum() / (a + b)[feature[ends[:-1]]].sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(a > 0, a * np.log(a / ((a + b) * share)), 0)
        gain += np.where(b > 0, b * np.log(b / ((a + b) * (1 - share))), 0)
    marks = (gain > np.log(n_features)) & (a * (1 - share) > 10 * b * share)
    out = np.zeros(n_words, bool)
    out[word[marks[feature]]] = True
    return out & own


def _grouped(lengths: list[int] | np.ndarray) -> Iterable[np.ndarray]:
    """Rows that have tokens, in groups of bounded size; a longer text has its own group."""
    rows = np.flatnonzero(lengths)
    total = np.cumsum(np.array(lengths)[rows]) // _TOKENS_AT_ONCE
    return np.split(rows, np.flatnonzero(np.diff(total)) + 1) if len(rows) else []


def _offsets(text: str, places: np.ndarray) -> list[tuple[int, int]]:
    """Character spans of the tokens at `places`; neighbours join into one span."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = text
    wanted, spans, before = set(places.tolist()), [], -2
    for i, m in enumerate(WORD.finditer(lowered)):
        if i in wanted:
            start = spans.pop()[0] if before == i - 1 else m.start()
            spans.append((start, m.end()))
            before = i
    return spans


def fit_toxicity(labelled: DataFrame, docs_per_label: int = 1000) -> ToxicityModel:
    """A model from `labelled` (doc_id, text, toxic).

    It learns from at most `docs_per_label` whole texts of each label, picked by a hash of their
    ids. Rows without text or label are left out. Without toxic rows, every score is low."""
    known = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "text", "toxic")
    sample = sample_by_label(known.select("doc_id", "toxic"), "toxic", docs_per_label).select("doc_id")
    # Bounded by docs_per_label ids for each of two labels. Only the texts of these are moved.
    rows = known.join(F.broadcast(sample), "doc_id", "left_semi").toPandas().sort_values("doc_id")
    return ToxicityModel(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A struct (score, spans) for each whole text: 0 to 1, higher when toxic, and the start and
    end of each toxic span in characters. A null text counts as empty; an empty text has the
    score of one without any toxic word."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, spans array<struct<start: int, end: int>>")
    def scored(texts: pa.Array) -> pa.Array:
        score, spans = shared.value(t.as_py() for t in texts)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        listed = pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], kind)
        return pa.StructArray.from_arrays([pa.array(score), listed], names=["score", "spans"])

    return scored(text)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    `held_out` marks the fifth of documents, by a checksum of the id, whose labels the model
    never sees."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.where(~held_out).join(labels, "doc_id"))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, model, F.col("text")).alias("t"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("t.score").alias("score"),
        (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        F.col("t.spans").alias("spans"),
    )

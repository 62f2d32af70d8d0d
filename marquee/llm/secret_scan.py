"""Passwords, keys and tokens in texts.

Three kinds have a known form: `assign` (a value assigned to a name such as "password"), `access` (an
access key id) and `hex` (a long run of hexadecimal digits). The fourth, `entropy`, needs none. It looks
at all long strings of characters that keys are written in, and slides a window along them. A string
counts as a secret if the characters of some window are as evenly spread as those of a random key.
Strings that are known to look random without being secret, such as UUIDs and checksums, are passed over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text_bytes import row_ranges, utf8
from marquee.sources.tables import read_table

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
_SHORTEST_VALUE = 8


@dataclass(frozen=True)
class CharacterClass:
    """Strings of these characters, and the entropy (bits a character) that a window of them reaches
    if it is random. Each part of `needs` must occur in the string."""

    characters: str
    window: int
    bits: float
    needs: tuple[str, ...]


_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass(_DIGITS + "abcdefABCDEF", 24, 3.0, (_DIGITS, "abcdefABCDEF")),
    CharacterClass(_DIGITS + _LOWER + _LOWER.upper() + "+/_=-", 20, 3.7, (_DIGITS, _LOWER + _LOWER.upper())),
)

ALLOWED = (
    r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}",
    r"(?i:sha|md)-?[0-9]+[-=:/].+",
    r".*(?i:example|placeholder|changeme|your[-_]).*",
    r".*(?:0123456789|1234567890|(?i:abcdefghij)).*",
)
"""Whole strings that aren't secrets: UUIDs, named checksums, stand-ins and alphabets."""

ALLOWED_BEFORE = r"(?i:sha[0-9]*|md5|checksum|digest|etag|commit|uuid|https?:|www\.)[^\s]*[\s:=\"'(]*\Z"
"""What stands before a string that isn't a secret: the name of a checksum, or the rest of a web address."""

_CONTEXT = 200
_BYTES_AT_ONCE = 1 << 20
_UNIT = 2**32


def window_entropy(characters: np.ndarray, window: int) -> np.ndarray:
    """Shannon entropy of the last `window` characters at each place, in bits a character.

    The sum of c * log2(c) over all character counts c is kept up to date: each step only changes
    the counts of the character that enters and of the one that leaves. Sums are whole numbers of
    small units, so nothing drifts on long strings. Places with fewer characters before them have no
    meaning.
    """
    n = len(characters)
    counts = np.arange(window + 2)
    weight = np.rint(counts * np.log2(np.maximum(counts, 1)) * _UNIT).astype(np.int64)
    # Places sorted by character: the difference of two ranks counts a character between two places.
    keys = characters.astype(np.int64) * n + np.arange(n)
    keys.sort()

    def count(character: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        own = character.astype(np.int64) * n
        return np.searchsorted(keys, own + stop) - np.searchsorted(keys, own + np.maximum(first, 0))

    at = np.arange(n)
    entering = count(characters, at - window + 1, at)
    change = weight[entering + 1] - weight[entering]
    if n > window:
        leaving = count(characters[:-window], at[window:] - window, at[window:])
        change[window:] -= weight[leaving] - weight[leaving - 1]
    return np.log2(window) - np.cumsum(change) / _UNIT / window


def _members(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


def _random_strings(data: np.ndarray, offsets: np.ndarray, kind: CharacterClass) -> Iterator[tuple[int, int]]:
    """First byte and end of the strings of a class that have a random window."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _members(kind.characters)[data]
    edges = inside[1:] != inside[:-1]
    # A string ends where its text does.
    joined = offsets[(offsets > 0) & (offsets < len(data))]
    joined = joined[inside[joined] & inside[joined + 1]]
    begins, ends = edges & inside[1:], edges & inside[:-1]
    begins[joined] = ends[joined] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    long = ends - begins >= kind.window
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return
    lengths = ends - begins
    first = np.cumsum(lengths) - lengths
    characters = data[np.arange(lengths.sum()) + np.repeat(begins - first, lengths)]
    entropy = window_entropy(characters, kind.window)
    # Windows that begin in the string before don't count.
    entropy[np.arange(len(characters)) - np.repeat(first, lengths) < kind.window - 1] = 0
    random = np.maximum.reduceat(entropy, first) >= kind.bits
    for needed in kind.needs:
        random &= np.logical_or.reduceat(_members(needed)[characters], first)
    yield from zip(begins[random].tolist(), ends[random].tolist())


def _known_forms(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, name in enumerate(PATTERN_KINDS):
        for match in _PATTERNS[name].finditer(text):
            if name != "assign" or match.end() - match.start(1) >= _SHORTEST_VALUE:
                found.append((match.start(), kind, match.end()))
    return found


class SecretFinder:
    """Start, kind (its place in `KINDS`) and end of the secrets in each of many texts."""

    def __init__(self, allowed: tuple[str, ...] = ALLOWED, allowed_before: str = ALLOWED_BEFORE) -> None:
        self._allowed = re.compile("|".join(f"(?:{a})" for a in allowed), re.S)
        self._before = re.compile(allowed_before)

    def __call__(self, texts: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
        data, offsets = utf8(texts)
        for start, stop in row_ranges(offsets, _BYTES_AT_ONCE):
            own = offsets[start : stop + 1] - offsets[start]
            part = data[offsets[start] : offsets[stop]]
            strings = sorted({s for kind in CLASSES for s in _random_strings(part, own, kind)}, key=lambda s: (s[0], -s[1]))
            rows = np.searchsorted(own, [s[0] for s in strings], "right") - 1
            by_row: dict[int, list[tuple[int, int]]] = {}
            for row, (first, end) in zip(rows.tolist(), strings):
                by_row.setdefault(row, []).append((first - int(own[row]), end - int(own[row])))
            for row in range(stop - start):
                text = texts[start + row].as_py() or ""
                found = _known_forms(text)
                yield sorted(found + self._added(text, by_row.get(row, []), found))

    def _added(self, text: str, strings: list[tuple[int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The random strings that aren't allowed and that touch no secret already found."""
        out: list[tuple[int, int, int]] = []
        taken = sorted((start, end) for start, _, end in known)
        raw, seen, characters, nearest, free = text.encode() if strings else b"", 0, 0, 0, 0
        for first, end in strings:
            # Bytes to characters; the strings themselves are ASCII.
            characters += len(raw[seen:first].decode())
            seen = first
            start, stop = characters, characters + end - first
            while nearest < len(taken) and taken[nearest][0] < stop:
                free = max(free, taken[nearest][1])
                nearest += 1
            if start < free or self._allowed.fullmatch(text, start, stop) or self._before.search(text[max(0, start - _CONTEXT) : start]):
                continue
            out.append((start, len(PATTERN_KINDS), stop))
            free = stop
        return out


def _spans(texts: pa.Array) -> pa.Array:
    offsets, rows = [0], []
    for found in SecretFinder()(texts):
        rows += found
        offsets.append(len(rows))
    starts, kinds, ends = zip(*rows) if rows else ((), (), ())
    items = pa.StructArray.from_arrays(
        [pa.array([KINDS[k] for k in kinds], pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
        names=["kind", "start", "end"],
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def secret_spans(text: Column) -> Column:
    """All secrets of a whole text as an array of (kind, start, end), ordered by start and then by kind as
    in `KINDS`. Positions count characters; the end is exclusive. Secrets of known form may overlap
    each other, an `entropy` span overlaps none. A null or empty text has none."""
    return F.arrow_udf(_spans, "array<struct<kind: string, start: int, end: int>>")(text)


def without_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with `mask` in place of each secret; overlapping secrets share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        apart = F.concat(done["text"], between, F.lit(mask))
        merged = F.when(span["start"] < done["at"], done["text"]).otherwise(apart)
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), merged.alias("text"))

    return F.aggregate(spans, start, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document. `base_sha256` is a digest of those of known
    form, for comparing two runs without their texts."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )

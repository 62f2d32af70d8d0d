"""Benchmark questions in documents, also with other numbers, names and units.

Both sides become templates: numbers, capitalised words and units turn into typed placeholders.
The hashes of a document's five-word windows are looked up in those of the benchmark. If enough of
a question's windows are found, the placeholders must agree as well: whatever replaces a number or
name in one place has to replace it everywhere in that copy of the question. Copies are told apart by
how far each window has moved.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text_bytes import KeyTable, mix
from marquee.sources.tables import read_table

WINDOW = 5
# Units of measure and money, as they follow a number in English, German, French and Spanish.
UNITS = frozenset(
    "mm cm m km inch inches ft feet foot yards miles mile meter meters metre metres mg g kg grams pounds lb lbs oz ml l "
    "liter liters litre litres seconds minutes hours days weeks months years percent degrees dollars dollar cents euro "
    "euros usd eur minuten stunden tage wochen monate jahre prozent heures jours semaines mois ans minutos horas semanas "
    "meses kmh mph kwh watts volts".split()
)
# Words that begin sentences and questions with a capital without being names.
STARTERS = frozenset(
    "what which who whom whose when where why how is are was were do does did can could will would should has have had if "
    "the an in on at for from to of and or but as by with this that these those there it he she they we you his her their "
    "find name give calculate compute explain describe choose select "
    "was wer wen wem wessen wann wo warum wie welche welcher welches ist sind war hat haben kann wenn der die das ein eine "
    "im am und es er sie wir "
    "que quel quelle quels quelles qui quand où pourquoi comment combien est sont le la les un une si il elle ils elles dans "
    "qué cuál cuáles quién quiénes cuándo dónde cómo cuánto cuánta cuántos cuántas por es son el los las una en".split()
)
_NUMBER = re.compile(r"[0-9][0-9.,:/]*(?:st|nd|rd|th|%)?")
_OUTER = re.compile(r"^\W+|\W+$")
_PLACEHOLDERS = {"number": 1, "name": 2, "unit": 3}
_LITERAL = np.uint64(16)
_LEAST_LITERALS = 2
_SHORTEST_PHRASE = 3
"""Words of the shortest question that is looked for; "Why?" is no sign of a benchmark."""
_LEAST_LITERALS_IF_CHANGED = 6
_CACHED_WORDS = 1 << 20
_TOKENS_AT_ONCE = 1 << 19


class _Codes(dict):
    """The code of each word: a placeholder's number, the hash of any other word, or 0 for
    punctuation alone."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        bare = _OUTER.sub("", word)
        if not bare:
            code = 0
        elif _NUMBER.fullmatch(bare):
            code = _PLACEHOLDERS["number"]
        elif bare.lower() in UNITS:
            code = _PLACEHOLDERS["unit"]
        elif bare[0].isupper() and not bare.isupper() and bare.lower() not in STARTERS:
            code = _PLACEHOLDERS["name"]
        else:
            code = xxhash.xxh3_64_intdigest(bare.lower()) | 16
        self[word] = code
        return code


def _windows(codes: np.ndarray) -> np.ndarray:
    """Hashes of all windows; 0 for those with too few literal words to tell anything."""
    n = max(0, len(codes) - WINDOW + 1)
    out, literals = np.zeros(n, np.uint64), np.zeros(n, np.int8)
    for j in range(WINDOW):
        part = codes[j : j + n]
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + part)
        literals += part >= _LITERAL
    return np.where(literals >= _LEAST_LITERALS, out, np.uint64(0))


def _spoken(words: list[str]) -> list[str]:
    """Words as they are compared literally: in small letters, without marks other than a closing one."""
    bare = [_OUTER.sub("", w).lower() or w for w in words]
    return [b + "?" if w.endswith("?") and b != w else b for w, b in zip(words, bare)]


class PhraseIndex:
    """Questions too short or too common in form for windows. They are only found word for word."""

    def __init__(self) -> None:
        self.by_end: dict[str, list[tuple[list[str], int]]] = defaultdict(list)

    def add(self, item: int, text: str) -> None:
        phrase = _spoken(text.split())
        if len(phrase) >= _SHORTEST_PHRASE:
            self.by_end[phrase[-1]].append((phrase, item))

    def matches(self, words: list[str]) -> list[tuple]:
        if not self.by_end:
            return []
        spoken, found = _spoken(words), set()
        for end, word in enumerate(spoken, 1):
            for phrase, item in self.by_end.get(word, ()):
                if spoken[max(0, end - len(phrase)) : end] == phrase:
                    found.add(item)
        return [(item, 1.0, False) for item in sorted(found)]


class TemplateIndex:
    """The windows of benchmark questions, by hash."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        codes, hashes, of, at = _Codes(), [], [], []
        self.phrases = PhraseIndex()
        self.ids, self.words, self.literal, self.sizes = [], [], [], []
        for number, (item, text) in enumerate(items):
            words = [w for w in (text or "").split() if codes[w]]
            found = _windows(np.array([codes[w] for w in words], np.uint64))
            used = np.flatnonzero(found)
            if not len(used):
                self.phrases.add(item, text or "")
            hashes.append(found[used])
            of.append(np.full(len(used), number))
            at.append(used)
            self.ids.append(item)
            self.words.append(words)
            self.literal.append([codes[w] >= _LITERAL for w in words])
            self.sizes.append(len(used))
        hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(hashes, kind="stable")
        self.of, self.at = np.concatenate([[], *of])[order].astype(int), np.concatenate([[], *at])[order].astype(int)
        keys, self.first = np.unique(hashes[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.table = KeyTable(keys if len(keys) else np.zeros(1, np.uint64))

    def matches(self, words: list[str], places: np.ndarray, rows: np.ndarray, share: float) -> list[tuple]:
        """Questions with at least `share` of their windows among a document's: (item_id, share,
        whether placeholders stand for other words than in the benchmark)."""
        met = defaultdict(list)
        for place, row in zip(places.tolist(), rows.tolist()):
            for k in range(self.first[row], self.first[row + 1]):
                met[self.of[k]].append((self.at[k], place))
        out = []
        for item, pairs in met.items():
            best = (0.0, False)
            for copy in self._copies(pairs, share * self.sizes[item], len(self.words[item])):
                kept, changed = self._consistent(self.words[item], words, copy)
                found = len({a for a, _ in kept})
                if changed and self._literals(item, kept) < _LEAST_LITERALS_IF_CHANGED:
                    continue
                if found >= share * self.sizes[item]:
                    best = max(best, (found / self.sizes[item], not changed))
                if best == (1.0, True):
                    break
            if best[0]:
                out.append((self.ids[item], best[0], not best[1]))
        return out

    def _literals(self, item: int, pairs: list[tuple[int, int]]) -> int:
        """How many words of the question, placeholders aside, the windows hold."""
        return sum(self.literal[item][i] for i in {a + j for a, _ in pairs for j in range(WINDOW)})

    @staticmethod
    def _copies(pairs: list[tuple[int, int]], least: float, n_words: int) -> Iterator[list[tuple[int, int]]]:
        """Groups of at least `least` windows that may be one copy of a question: those that moved
        equally far, those that moved almost so, and all, for a copy with text in between."""
        if len({a for a, _ in pairs}) < least:
            return
        moved = sorted(pairs, key=lambda pair: pair[1] - pair[0])
        by = [b - a for a, b in moved]
        for start in range(len(moved)):
            if start and by[start] == by[start - 1]:
                continue
            for slack in (0, 2 + n_words // 10):
                stop = bisect_right(by, by[start] + slack)
                if stop - start >= least:
                    yield moved[start:stop]
        yield pairs

    @staticmethod
    def _consistent(asked: list[str], words: list[str], pairs: list[tuple[int, int]]) -> tuple[list, bool]:
        """The windows whose placeholders all follow each one's most frequent replacement."""
        codes = _Codes()
        slots = [
            [(_OUTER.sub("", asked[a + j]), _OUTER.sub("", words[b + j])) for j in range(WINDOW) if codes[asked[a + j]] < 16]
            for a, b in pairs
        ]
        seen = defaultdict(Counter)
        for window in slots:
            for old, new in window:
                seen[old][new] += 1
        usual = {old: new.most_common(1)[0][0] for old, new in seen.items()}
        kept = [pair for pair, window in zip(pairs, slots) if all(usual[old] == new for old, new in window)]
        return kept, any(old != new for old, new in usual.items())


_FOUND = "array<struct<item_id: long, share: double, changed: boolean>>"
_FOUND_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("changed", pa.bool_())]))


def _search(index: TemplateIndex, share: float, texts: pa.Array) -> pa.Array:
    codes, out = _Codes(), []
    waiting: list[list[str]] = []

    def flush() -> None:
        lengths = np.array([len(w) for w in waiting])
        all_codes = np.fromiter((codes[w] for words in waiting for w in words), np.uint64, lengths.sum())
        ends = np.cumsum(lengths)
        for words, start, end in zip(waiting, (ends - lengths).tolist(), ends.tolist()):
            own = all_codes[start:end]
            used = np.flatnonzero(own)
            windows = _windows(own[used])
            rows, found = index.table.find(windows)
            hits = np.flatnonzero(found & (windows > 0))
            kept = [words[i] for i in used.tolist()] if len(hits) else []
            hits_found = index.matches(kept, hits, rows[hits], share) if len(hits) else []
            hits_found += index.phrases.matches(words)
            out.append([dict(zip(("item_id", "share", "changed"), m)) for m in hits_found])
        waiting.clear()

    size = 0
    for text in texts:
        waiting.append((text.as_py() or "").split())
        size += len(waiting[-1])
        if size >= _TOKENS_AT_ONCE:
            flush()
            size = 0
    flush()
    return pa.array(out, _FOUND_ARROW)


def _searcher(shared: Broadcast, share: float) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: _search(shared.value, share, texts)


def benchmark_matches(benchmark: DataFrame, text: Column, share: float = 0.8, items_at_once: int = 50_000) -> Column:
    """The benchmark questions that a whole text holds: an array of item_id, the share of the
    question's windows found, and whether its numbers, names or units were changed.

    `benchmark` has item_id and text. Every task gets an index of at most `items_at_once`
    questions; a larger benchmark is searched part by part. A question under five words, or of little
    more than placeholders, is found word for word as a whole; one under three words isn't looked for. One with
    fewer than six words other than placeholders is only found unchanged. A null or empty text holds none."""
    spark = benchmark.sparkSession
    known = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    parts = -(-known.count() // items_at_once)
    found = [F.array().cast(_FOUND)]
    for part in range(parts):
        own = known.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        index = TemplateIndex([tuple(r) for r in own.collect()])
        shared = spark.sparkContext.broadcast(index)
        found.append(F.arrow_udf(_searcher(shared, share), _FOUND)(text))
    return F.concat(*found) if len(found) > 1 else found[0]


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document and benchmark question that it holds, literally or re-parameterised."""
    docs = read_table(spark, folder, "documents")
    found = benchmark_matches(read_table(spark, folder, "benchmark"), F.col("text"))
    return docs.select("doc_id", F.inline(found))

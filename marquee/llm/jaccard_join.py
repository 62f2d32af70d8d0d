"""Near-duplicate documents: a Jaccard join on word n-grams by blocked matrix products.

Think of documents as the rows and n-grams as the columns of a sparse matrix; its product with
itself counts the n-grams that two documents share. Three steps keep that product small and
exact:

1. Documents with equal n-gram sets become one row.
2. Two sets can only be similar enough if they meet in their first few n-grams, under one order
   for all documents; the sets' sizes say in how many. Common n-grams come last in that order, so
   documents that merely share a passage rarely meet.
3. Documents that meet in an n-gram go to the group of the smallest document that has it. Their
   first n-grams already rule most pairs out, before any text moves. The rest of a group is
   multiplied in blocks. It returns which documents are linked, not the pairs, so the number of
   rows stays that of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.prefilter import probably_in
from marquee.llm.text_bytes import KeyTable, WordHasher, mix, shingle_sets
from marquee.session import checkpoint_root, stored
from marquee.sources.tables import read_table

COMMON_SHARE = 1 / 5000
"""An n-gram is common if at least this share of all documents has it. No more than the mean number
of n-grams in a document, divided by this, can be, whatever the number of documents."""

_SHARE_AT_ONCE = 1 / 1000
"""Only n-grams in this share of the documents of some batch are counted at all. So every other
n-gram is in at most about this share of all documents."""
_LEAST_COMMON = 4
_COLUMNS = 4096
_GRAMS_AT_ONCE = 1 << 16
_GROUP = ["centre", "i", "j"]


def _count_common(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        sets = list(shingle_sets(batch["text"], words, hasher))
        grams = np.concatenate([np.zeros(0, np.uint64), *sets])
        grams.sort()
        others = max(_LEAST_COMMON, int(np.ceil(_SHARE_AT_ONCE * len(sets)))) - 1
        common = np.unique(grams[others:][grams[others:] == grams[: max(0, len(grams) - others)]])
        n = np.searchsorted(grams, common, "right") - np.searchsorted(grams, common)
        yield pa.record_batch([pa.array(common.view(np.int64)), pa.array(n)], ["gram", "n"])


def _common_grams(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Common n-grams and the number of documents that have each. They only set the order."""
    found = docs.select("text").mapInArrow(lambda b: _count_common(words, b), "gram long, n long")
    least = COMMON_SHARE * docs.count()
    table = found.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas()
    grams = table["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], table["n"].to_numpy(np.int64)[order]


def _order_keys(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Each n-gram's key in the order of all documents: by hash, common ones last and the most
    common at the very end. `common` has their number of documents, 0 for all others."""
    late = np.minimum(common, (1 << 20) - 1).astype(np.uint64) << np.uint64(43)
    return np.where(common > 0, np.uint64(1 << 63) | late | (grams >> np.uint64(21)), grams >> np.uint64(1))


def _prefix_length(n: int, percent: int) -> int:
    """How many of the first n-grams must hold one of any similar set."""
    return n - -(-percent * n // 100) + 1 if n else 0


def _together(sets: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of several sets as one array, and where each set begins and the last one ends."""
    some, n = [], 0
    for grams in sets:
        some.append(grams)
        n += len(grams)
        if n >= _GRAMS_AT_ONCE:
            yield np.concatenate(some), np.cumsum([0, *map(len, some)])
            some, n = [], 0
    if some:
        yield np.concatenate(some), np.cumsum([0, *map(len, some)])


def _describe(words: int, percent: int, common, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, (keys, counts) = WordHasher(), common.value
    table = KeyTable(keys) if len(keys) else None
    for batch in batches:
        sizes, a, b, prefixes = [], [], [], []
        for grams, cuts in _together(shingle_sets(batch["text"], words, hasher)):
            known = np.zeros(len(grams), np.int64)
            if table is not None and len(grams):
                row, found = table.find(grams)
                known[found] = counts[row[found]]
            # A set's checksums are differences of running ones.
            parity = np.append(np.uint64(0), np.bitwise_xor.accumulate(mix(grams)))[cuts]
            total = np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D))))[cuts]
            sizes.extend(np.diff(cuts))
            a.extend(parity[1:] ^ parity[:-1])
            b.extend(total[1:] - total[:-1])
            for own in np.split(_order_keys(grams, known), cuts[1:-1]):
                prefixes.append(np.sort(own)[: _prefix_length(len(own), percent)].view(np.int64))
        ends = np.cumsum([0, *map(len, prefixes)])
        flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
        columns = [
            batch["doc_id"],
            pa.array(sizes, pa.int64()),
            pa.array(np.array(a, np.uint64).view(np.int64)),
            pa.array(np.array(b, np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
        ]
        yield pa.record_batch(columns, ["doc_id", "n", "a", "b", "prefix"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share: the product of their incidence matrix with its
    transpose, added up over blocks of columns."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    number = np.cumsum(n > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        block = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        out += block @ block.T
    return out


def _may_link(sizes: np.ndarray, heads: list[np.ndarray], percent: int) -> np.ndarray:
    """Which documents of a group could be linked to another one, by the upper halves of their
    first keys.

    Below the smaller of two sets' last halves both sets are known in full. What differs there
    differs in the whole sets, and similar sets can only differ in so many n-grams."""
    ordered = np.sort(sizes)
    if not (100 * ordered[:-1] >= percent * ordered[1:]).any():
        return np.zeros(len(sizes), bool)
    shared, last = _overlaps(heads), np.array([h[-1] for h in heads])
    known = np.stack([np.minimum(np.searchsorted(h, last), len(h) - 1) for h in heads])
    total = sizes[:, None] + sizes
    possible = (known + known.T - 2 * shared) * (100 + percent) <= (100 - percent) * total
    possible &= (shared > 0) & (100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes))
    np.fill_diagonal(possible, False)
    return possible.any(axis=1)


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents with links in the group, and the smallest document reachable by them."""
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    overlap, sizes = _overlaps(sets), np.array([len(s) for s in sets])
    overlap = overlap.astype(np.int64)
    links = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(links, True)
    label = np.full(len(ids), -1)
    for i in range(len(ids)):
        if label[i] < 0:
            reached = np.zeros(len(ids), bool)
            new = np.array([i])
            while len(new):
                reached[new] = True
                new = np.flatnonzero(links[new].any(axis=0) & ~reached)
            label[reached] = i
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def _groups(rows: Iterator[tuple]) -> Iterator[tuple[tuple, list, list]]:
    """Groups of two documents or more from (group, doc_id, value) rows, in which the rows of a
    group follow one another."""
    for group, members in groupby(rows, key=itemgetter(0)):
        _, ids, values = zip(*members)
        if len(ids) > 1:
            yield group, list(ids), list(values)


def _group_keys(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
    return zip(*(batch[k].to_pylist() for k in _GROUP))


def _filter_groups(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            heads = (np.unique(h.values.to_numpy().view(np.uint32)) for h in batch["heads"])
            yield from zip(_group_keys(batch), batch["doc_id"].to_pylist(), zip(batch["n"].to_pylist(), heads))

    for group, ids, values in _groups(rows()):
        sizes, heads = zip(*values)
        kept = np.array(ids)[_may_link(np.array(sizes), list(heads), percent)]
        if len(kept):
            yield pa.record_batch([*(pa.array([k] * len(kept)) for k in group), pa.array(kept)], [*_GROUP, "doc_id"])


def _link_groups(words: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    rows = (
        row
        for batch in batches
        for row in zip(_group_keys(batch), batch["doc_id"].to_pylist(), shingle_sets(batch["text"], words, hasher))
    )
    for _, ids, sets in _groups(rows):
        yield pa.record_batch([pa.array(x) for x in _linked(np.array(ids), sets, percent)], ["u", "v"])


def _members(first: DataFrame, percent: int) -> DataFrame:
    """Groups (centre, doc_id) of documents that meet in one of their first n-grams and could be
    linked to another one there.

    Two documents that first meet in an n-gram differ in all those before it, and similar ones can
    only differ in so many. `room` says how many more a document's own size allows; that of both
    together must not be negative. Nor may their sizes differ too much.

    A common n-gram may be in very many documents, so its group is summed up first and then joined.
    The others have small groups and are far more, so they are sent only once."""
    packed = F.shiftleft("n", 31).bitwiseOR(F.col("place"))
    met = first.select("doc_id", "n", F.posexplode("prefix").alias("place", "gram")).select("gram", "doc_id", packed.alias("packed"))
    n, place = F.shiftright("packed", 31), F.col("packed").bitwiseAND((1 << 31) - 1)
    unpacked = "gram", "doc_id", n.alias("n"), ((100 - percent) * n - (100 + percent) * place).alias("room")

    group = Window.partitionBy("gram")
    by_size, by_room = group.orderBy("n", "doc_id"), group.orderBy(F.desc("room"), "doc_id")
    most_room = F.when(F.row_number().over(by_room) == 1, F.lead("room").over(by_room)).otherwise(F.first("room").over(by_room))
    rare = met.where("gram >= 0").repartition("gram").select(*unpacked)
    rare = rare.select(
        F.min("doc_id").over(group).alias("centre"), "doc_id", "n", "room", most_room.alias("most_room"),
        F.lag("n").over(by_size).alias("smaller"), F.lead("n").over(by_size).alias("larger"),
    )
    rare = rare.where(f"room + most_room >= 0 AND (100 * smaller >= {percent} * n OR 100 * n >= {percent} * larger)")

    common = met.where("gram < 0").select(*unpacked)
    groups = common.groupBy("gram").agg(F.min("doc_id").alias("centre"), F.count("*").alias("size"), F.max("room").alias("most_room"))
    common = common.join(groups.where("size > 1").hint("rebalance"), "gram").where("room + most_room >= 0")
    return rare.select("centre", "doc_id").union(common.select("centre", "doc_id")).distinct()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, block_rows: int = 1024) -> DataFrame:
    """Classes of near-duplicate documents (doc_id, n_shingles, component_id).

    A document's set holds its distinct runs of `words` words, with A-Z in lower case; all its
    words, if there are fewer. Two documents are linked if they share at least `percent` percent of
    the n-grams that either has. `component_id` is the smallest doc_id that can be reached by links,
    the document's own included. A null text, or one without words, has an empty set and no
    links. Rows with the same doc_id each get a row. `docs` needs doc_id (long, not null) and text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = spark.sparkContext.broadcast(_common_grams(docs, words))
    schema = "doc_id long, n long, a long, b long, prefix array<long>"
    described = stored(docs.mapInArrow(lambda b: _describe(words, percent, common, b), schema), "shingles")

    whole = ["n", "a", "b"]
    distinct = described.where("n > 0").groupBy(*whole).agg(F.min("doc_id").alias("doc_id"))
    first = described.join(distinct.select("doc_id", *whole), ["doc_id", *whole], "left_semi")
    members = _members(first, percent).checkpoint()

    # A large group is dealt into blocks, and each two blocks meet in a task of their own.
    blocks = members.groupBy("centre").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    dealt = members.join(blocks.hint("rebalance"), "centre").withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).where("blocks = 1 OR own != other")
    dealt = dealt.select("centre", "doc_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    upper = F.transform("prefix", lambda gram: F.shiftright(gram, 32).cast("int"))
    heads = dealt.join(described.select("doc_id", "n", upper.alias("heads")), "doc_id")
    heads = heads.repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    schema = "centre long, i long, j long, doc_id long"
    close = heads.mapInArrow(lambda b: _filter_groups(percent, b), schema).checkpoint()

    texts = probably_in(docs, close, "doc_id").join(close, "doc_id")
    texts = texts.repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    links = texts.mapInArrow(lambda b: _link_groups(words, percent, b), "u long, v long")

    components = connected_components(links)
    classes = distinct.join(components, distinct["doc_id"] == components["node"], "left")
    classes = classes.select(*whole, F.coalesce("component", "doc_id").alias("component_id")).hint("rebalance")
    found = described.join(classes, whole, "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def run_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: runs of four words, 85 percent in common."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)

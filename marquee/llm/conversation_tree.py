"""The tree of all beginnings that conversations share, and what storing each beginning once saves.

A node is a sequence of turns with which at least one conversation starts. Conversations are sorted by
their turns and cut into shards, so that a subtree lies in one shard or in neighbouring ones. Each
shard writes its tree as balanced parentheses: `(` where a node begins and `)` after its last
descendant. The parenthesis that closes a node delimits its subtree, so leaves and savings of a
subtree are differences of running totals. Only the nodes at the border of two shards are in both;
their parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root, stored

_BLOCK = 64
_FAR = np.iinfo(np.int64).max
_IDS_AT_ONCE = 4096
_NO_ENDS = hashlib.sha256().hexdigest()
_ENDS = "a long, b long, conv_id long, n long, ends_sha256 string"
_PARTS = (
    "node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)


def _digests(*columns: Column | str) -> tuple[Column, Column]:
    """Two independent hashes, 128 bits together."""
    return F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")


def _paths(turns: DataFrame, conversations: DataFrame, tokens: str | None) -> DataFrame:
    """Each conversation with the digests (path) and sizes of its turns. Texts stay where they are."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.coalesce(F.col(tokens).cast("long"), F.lit(0)) if tokens else F.length(text).cast("long")
    turn = F.struct("turn", *_digests(role, text), size.alias("size"))
    grouped = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return (
        conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(grouped, "conv_id", "left")
        .withColumn("t", F.coalesce("t", F.array().cast(grouped.schema["t"].dataType)))
        .select("conv_id", F.transform("t", lambda t: F.struct(t["a"], t["b"])).alias("path"), F.col("t.size").alias("sizes"))
    )


def _merge_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from the ranges of its ids, which follow each other. Only a running
    digest is kept, however many there are."""
    names = ["a", "b", "conv_id", "n", "ends_sha256"]
    path, first, n, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, least, count, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "least", "count", "ids"))):
            if path == (a, b):
                digest.update(b",")
            else:
                if path:
                    done.append((*path, first, n, digest.hexdigest()))
                path, first, n, digest = (a, b), least, 0, hashlib.sha256()
            n += count
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))))
    if path:
        yield pa.RecordBatch.from_pydict(dict(zip(names, ([x] for x in (*path, first, n, digest.hexdigest())))))


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once, with the number of its conversations (n), the smallest of their ids and a digest
    of all. The ids of a conversation with many copies travel in ranges of bounded size."""
    named = paths.select("conv_id", *_digests("path"), F.floor(F.col("conv_id") / _IDS_AT_ONCE).alias("range"))
    ranges = named.groupBy("a", "b", "range").agg(
        F.min("conv_id").alias("least"),
        F.count(F.lit(1)).alias("count"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
    )
    ends = ranges.repartition("a", "b").sortWithinPartitions("a", "b", "range").mapInArrow(_merge_ids, _ENDS)
    return paths.join(ends.drop("a", "b"), "conv_id")


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis, the place of the one that closes it.

    `excess` counts the open nodes after each parenthesis. A node is closed at the first later place with
    a smaller excess than at its opening. It is looked for in the node's own block, then among the
    smallest values of blocks and of ever larger ranges of them, and at last within the block found.
    """
    height = excess[opens]
    padded = np.full(-(-len(excess) // _BLOCK) * _BLOCK, _FAR)
    padded[: len(excess)] = excess
    smallest = [padded.reshape(-1, _BLOCK).min(axis=1)]
    while len(smallest[-1]) > 1:
        even = np.append(smallest[-1], [_FAR] * (len(smallest[-1]) % 2))
        smallest.append(even.reshape(-1, 2).min(axis=1))
    at = opens + 1

    def scan(going: np.ndarray) -> np.ndarray:
        """Moves on to the closing parenthesis or the end of the block; returns those at the end."""
        ended = []
        while len(going):
            going = going[padded[at[going]] >= height[going]]
            at[going] += 1
            last = at[going] % _BLOCK == 0
            ended.append(going[last])
            going = going[~last]
        return np.concatenate([*ended, going])

    inside = at % _BLOCK > 0
    left = np.concatenate([scan(np.flatnonzero(inside)), np.flatnonzero(~inside)])
    node, level, going = at[left] // _BLOCK, np.zeros(len(left), np.int64), np.arange(len(left))
    while len(going):
        depth = level[going[0]]
        going = going[smallest[depth][node[going]] >= height[left[going]]]
        node[going] = (node[going] + 1) // 2
        level[going] += 1
    for depth in range(len(smallest) - 1, 0, -1):
        down = np.flatnonzero(level == depth)
        node[down] *= 2
        node[down] += smallest[depth - 1][node[down]] >= height[left[down]]
        level[down] -= 1
    at[left] = node * _BLOCK
    scan(left)
    return at


def _smallest_within(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The smallest value of each range, from those of two ranges of a power of two that cover it."""
    power, out, width = np.floor(np.log2(stop - start)).astype(int), np.empty(len(start), np.int64), 1
    for p in range(power.max(initial=-1) + 1):
        own = np.flatnonzero(power == p)
        out[own] = np.minimum(values[start[own]], values[stop[own] - width])
        values = np.minimum(values[:-width], values[width:]) if len(values) > width else values
        width *= 2
    return out


def _common_turns(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the one before it."""
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(row)) - offsets[row]
    before = np.where((row > 0) & (depth < lengths[row - 1]), offsets[row - 1] + depth, -1)
    new = np.flatnonzero((before < 0) | (digests[before] != digests).any(axis=1))
    out = lengths.copy()
    rows, first = np.unique(row[new], return_index=True)
    out[rows] = depth[new[first]]
    return out


def _prefix_names(path: np.ndarray, depth: int) -> list[str]:
    """A name for each of the first beginnings of a path, from the empty one to `depth` turns."""
    running, out = hashlib.sha256(), []
    for turn in [b"", *(t.tobytes() for t in path[:depth])]:
        running.update(turn)
        out.append(running.hexdigest())
    return out


def _shard_nodes(shard: pa.Table, before: int, after: int) -> pa.Table:
    """The nodes of a shard's sorted paths.

    `before` and `after` are the depths down to which the first and the last path are shared with
    the neighbouring shards, -1 without a neighbour. Shared nodes get a name, and their values only
    cover this shard; what is counted once, such as the node itself, counts in its first shard.
    """
    path = shard["path"].combine_chunks()
    digests = np.stack([path.flatten().field(i).to_numpy() for i in (0, 1)], axis=1)
    offsets = np.append(0, np.cumsum(path.value_lengths().to_numpy()))
    lengths, common = np.diff(offsets), _common_turns(digests, offsets)
    common[0] = 0
    # The root opens first; each path closes what it doesn't share with the one before and opens the rest.
    runs = np.stack([np.append(0, lengths[:-1]) - common, lengths - common], axis=1).ravel()
    signs = np.repeat(np.tile([-1, 1], len(lengths)), runs)
    signs = np.concatenate([[1], signs, np.full(lengths[-1] + 1, -1)])
    excess, opens = np.cumsum(signs), np.flatnonzero(signs == 1)
    close = find_close(excess, opens)
    first, stop = np.arange(len(opens)), (close + 1 + excess[close]) // 2
    row = np.repeat(np.arange(len(lengths)), lengths)
    new = np.arange(len(row)) - offsets[row] >= common[row]
    depth = excess[opens] - 1

    def total(values: np.ndarray) -> np.ndarray:
        running = np.append(0, np.cumsum(values))
        return running[stop] - running[first]

    # A path ends at the last node that it opens.
    ends = np.cumsum(lengths - common)
    own, ids, digest = np.zeros(len(opens), np.int64), np.full(len(opens), _FAR), np.full(len(opens), _NO_ENDS, object)
    own[ends], ids[ends], digest[ends] = (shard[c].to_numpy() for c in ("n", "conv_id", "ends_sha256"))
    n_convs, conv_id = total(own), _smallest_within(ids, first, stop)
    starts_here = first > before
    size = np.append(0, shard["sizes"].combine_chunks().flatten().to_numpy()[new])
    leaf = signs[opens + 1] == -1
    leaf[-1] &= after < depth[-1]
    # The parent is the last node before, one level up.
    order = np.lexsort((first, depth))
    level_up = np.searchsorted(depth[order] * len(opens) + order, (depth - 1) * len(opens) + first) - 1
    parent = order[np.maximum(level_up, 0)]
    names = np.full(len(opens), None, object)
    names[: before + 1] = _prefix_names(digests[: lengths[0]], before)[: before + 1]
    last_path = np.flatnonzero(stop == len(opens))[: after + 1]
    names[last_path] = _prefix_names(digests[offsets[-2] :], after)[: after + 1]
    columns = {
        "node": names,
        "parent": np.where(first > 0, names[parent], None),
        "conv_id": conv_id,
        "depth": depth,
        "parent_conv_id": pa.array(conv_id[parent], mask=first == 0),
        "n_convs": n_convs,
        "n_children": np.bincount(parent[1:], starts_here[1:], len(opens)).astype(np.int64),
        "n_leaves": total(leaf),
        "saved_tokens": total((n_convs - starts_here) * size),
        "ends_sha256": digest,
    }
    return pa.table({k: v if isinstance(v, pa.Array) else pa.array(v, pa.string() if v.dtype == object else None) for k, v in columns.items()})


def _common_length(a: str, b: str) -> Column:
    """The number of leading elements that two different arrays share; -1 if one is null."""
    return F.coalesce(F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)) - 1, F.lit(-1)).cast("int")


def conversation_tree(
    turns: DataFrame, conversations: DataFrame | None = None, tokens: str | None = None, turns_per_shard: int = 1_000_000
) -> DataFrame:
    """All beginnings of conversations, from the empty one (depth 0).

    `turns` has conv_id, turn, role and text. Turns are ordered by their number, null first, then by content,
    and compared by role and text; null counts as empty. Repeated rows are turns of their own, and rows
    without a conv_id are left out. `conversations` lists all conv_ids, also those without turns;
    where it isn't given, all have turns. Without any conversation the result is empty.

    A beginning is named by the smallest conv_id that starts with it and by its number of turns, depth.
    Returns conv_id, depth, parent_conv_id (null at depth 0), n_convs (conversations that start with it),
    n_children, n_leaves (longest conversations below it, or itself), saved_tokens and ends_sha256 (of the
    sorted conv_ids that end there, joined by commas). saved_tokens is what is saved in its subtree by storing
    each turn once for all conversations that share it, in units of the column `tokens`, or in characters.

    One conversation's digests, 24 bytes for each turn, must fit into a task; texts needn't.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    paths = stored(_paths(turns, turns if conversations is None else conversations, tokens), "conversations")
    n = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 1
    shards = _distinct_paths(paths).repartitionByRange(-(-n // turns_per_shard), "path").sortWithinPartitions("path").checkpoint()

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = first or batch.slice(0, 1)["path"], batch.slice(len(batch) - 1)["path"]
        if first:
            shard = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, first, last], ["shard", "first", "last"])

    kind = shards.schema["path"].dataType.simpleString()
    found = shards.select("path").mapInArrow(borders, f"shard int, first {kind}, last {kind}")
    # One row for each shard.
    in_order = Window.orderBy("shard")
    sides = found.withColumn("previous", F.lag("last").over(in_order)).withColumn("next", F.lead("first").over(in_order))
    shared = {
        r.shard: (r.before, r.after)
        for r in sides.select("shard", _common_length("previous", "first").alias("before"), _common_length("last", "next").alias("after")).collect()
    }

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if rows:
            yield from _shard_nodes(pa.Table.from_batches(rows), *shared[TaskContext.get().partitionId()]).to_batches(10_000)

    parts = stored(shards.mapInArrow(nodes, _PARTS), "nodes")
    whole = parts.where("node IS NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))), F.lit(_NO_ENDS))
    merged = parts.where("node IS NOT NULL").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, ends.alias("ends_sha256")
    )
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_parent")).hint("rebalance")
    every = whole.unionByName(merged, allowMissingColumns=True).join(names, "parent", "left")
    parent = F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id")
    return every.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

Conversations are sorted by their turns and dealt into ranges, so every range
is a shard of neighbouring prefixes, however many conversations start alike.
Each shard packs its trie into a double array and walks its conversations
through it.  Only nodes on the paths of a shard's first and last conversation
can lie in several shards.  These few upper nodes are merged afterwards, and
what two shards both counted is taken off again.

Texts stay where they are: a turn travels as a digest and a length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch
from skyledger.llm.words import running

#: Turns that one trie holds, by and large; a longer conversation has a trie for itself.
SHARD_TURNS = 1 << 18
#: Slots searched at a time for a place where all children of a node fit.
WINDOW = 256

MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Nodes that other shards may have too also say where they lie; their children name them by path.
SHARD_NODE = NODE + ", parent_path binary, path binary, shard long, chars long, on_first boolean, on_last boolean, ended string"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, each as a key and its text's length.

    Takes conv_id, turn, role and text.  Turns go by ``turn``, NULL first, and
    equal ones by their keys; a NULL role or text is empty, repeated rows are
    turns of their own, and rows without a conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    turn = F.struct(F.col("turn"), key.alias("key"), F.length(text).alias("chars"))
    ordered = F.sort_array(F.collect_list(turn))
    rows = conversations.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    return rows.agg(F.transform(ordered, lambda t: F.struct(t.key.alias("key"), t.chars.alias("chars"))).alias("turns"))


class DoubleArray:
    """A trie in two arrays: the child of node s by turn c is base[s] + c, if check says s there."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.family_from = self.single_from = 1

    def _reserve(self, size: int) -> None:
        more = max(0, size - len(self.check))
        if more:
            more = max(more, len(self.check))
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _fit(self, codes: np.ndarray) -> int:
        """The base that puts all ``codes``, in ascending order, on free slots."""
        steps = codes - codes[0]
        while True:
            self._reserve(self.family_from + WINDOW + int(steps[-1]))
            free = self.family_from + np.flatnonzero(self.check[self.family_from : self.family_from + WINDOW] < 0)
            for step in steps:
                free = free[self.check[free + step] < 0]
                if not len(free):
                    break
            else:
                return int(free[0] - codes[0])
            self.family_from += WINDOW

    def _next_free(self, count: int) -> np.ndarray:
        found = []
        while count:
            width = max(count, WINDOW)
            self._reserve(self.single_from + width)
            free = self.single_from + np.flatnonzero(self.check[self.single_from : self.single_from + width] < 0)[:count]
            self.single_from = int(free[-1]) + 1 if len(free) == count else self.single_from + width
            count -= len(free)
            found.append(free)
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give each parent its children; equal parents stand together and have none yet."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        for start, size in zip(first[sizes > 1], sizes[sizes > 1]):
            family = np.sort(codes[start : start + size])
            self.base[parents[start]] = self._fit(family)
            self.check[self.base[parents[start]] + family] = parents[start]
        single = first[sizes == 1]
        slots = self._next_free(len(single))
        self.base[parents[single]] = slots - codes[single]
        self.check[slots] = parents[single]

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``codes``."""
        found = self.base[nodes] + codes
        if not (self.check[found] == nodes).all():
            raise KeyError("no such turn")
        return found


def _ids(conversations: np.ndarray) -> str:
    return ",".join(map(str, conversations.tolist()))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shard_nodes(conv: np.ndarray, turns: pa.ListArray, shard: int) -> pa.RecordBatch:
    """All trie nodes of conversations sorted by turns and id."""
    lengths = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = running(lengths)
    depth = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    by_level = np.argsort(depth, kind="stable")
    who_at, levels = np.repeat(np.arange(len(conv)), lengths)[by_level], running(np.bincount(depth))
    keys = turns.flatten().field("key")
    # Dense ids in level order: the children of a node mostly get neighbouring ones.
    codes = keys.take(pa.array(by_level)).dictionary_encode().indices.to_numpy().astype(np.int64)
    chars = turns.flatten().field("chars").to_numpy(zero_copy_only=False)[by_level]

    trie, at = DoubleArray(), np.zeros(len(conv), np.int64)
    edges = {side: [0] for side in (0, len(conv) - 1)}
    parts, ended = [], {}
    for level in range(len(levels)):
        if level:
            here = slice(levels[level - 1], levels[level])
            who, code, parent = who_at[here], codes[here], at[who_at[here]]
            first = np.flatnonzero((np.diff(parent, prepend=-1) != 0) | (np.diff(code, prepend=-1) != 0))
            trie.add(parent[first], code[first])
            at[who] = trie.step(parent, code)
            sizes = chars[here][first]
        else:
            who, first, sizes = np.arange(len(conv)), np.zeros(1, np.int64), np.zeros(1, np.int64)
        nodes = at[who[first]]
        for side, path in edges.items():
            if level and lengths[side] >= level:
                path.append(int(at[side]))
        # Conversations that end here stand first among the node's, in the order of their ids.
        ends = np.add.reduceat((lengths[who] == level).astype(np.int64), first)
        for k in np.flatnonzero(ends):
            ended[int(nodes[k])] = _ids(conv[who[first[k] : first[k] + ends[k]]])
        parts.append((nodes, np.full(len(nodes), level), np.diff(first, append=len(who)), np.minimum.reduceat(conv[who], first), sizes))

    node, level, members, smallest, size = (np.concatenate(column).astype(np.int64) for column in zip(*parts))
    parent = trie.check[node]
    totals = {m: np.zeros(len(trie.check), np.int64) for m in MEASURES[1:]}
    children, leaves, saved = totals.values()
    children += np.bincount(parent[1:], minlength=len(children))
    saved[node] = (members - 1) * size
    leaves[node] = children[node] == 0
    for nodes, depth_of, *_ in reversed(parts[1:]):
        for total in (leaves, saved):
            np.add.at(total, trie.check[nodes], total[nodes])

    path_of = {}
    for side, path in edges.items():
        name = bytes(16)
        for k, slot in enumerate(path):
            if k:
                name = hashlib.sha256(name + keys[int(offsets[side]) + k - 1].as_py()).digest()[:16]
            path_of[slot] = name
    number = np.full(len(trie.check), -1)
    number[list(path_of)] = np.arange(len(path_of))
    paths = pa.array(path_of.values(), pa.binary())
    named = lambda slots, mask: paths.take(pa.array(number[slots], mask=(number[slots] < 0) | mask))
    conv_at = np.zeros(len(trie.check), np.int64)
    conv_at[node] = smallest
    root = level == 0
    lies_on = lambda side: pa.array(np.isin(node, edges[side]))
    open_node = number[node] >= 0
    columns = {
        "conv_id": pa.array(smallest),
        "depth": pa.array(level),
        "parent_conv_id": pa.array(conv_at[parent], mask=root),
        "n_convs": pa.array(members),
        **{m: pa.array(total[node]) for m, total in totals.items()},
        "ends_sha256": pa.array([_sha256(ended.get(k, "")) for k in node.tolist()]),
        "parent_path": named(parent, root),
        "path": named(node, False),
        "shard": pa.array(np.full(len(node), shard)),
        "chars": pa.array(size),
        "on_first": lies_on(0),
        "on_last": lies_on(len(conv) - 1),
        "ended": pa.array([ended.get(k) if o else None for k, o in zip(node.tolist(), open_node)], pa.string()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Tries over runs of about ``limit`` turns; shards are numbered in the order of their prefixes."""
    number, waiting, turns = TaskContext.get().partitionId() << 32, [], 0

    def trie() -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        return shard_nodes(rows["conv_id"].to_numpy(), rows["turns"].combine_chunks(), number)

    for batch in batches:
        ends = np.cumsum(batch.column("turns").value_lengths().to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit - turns)) + 1
            part = batch.slice(start, end - start)
            waiting.append(part)
            turns += int(ends[min(end, len(batch)) - 1] - (ends[start - 1] if start else 0))
            start = end
            if turns >= limit:
                yield trie()
                number, waiting, turns = number + 1, [], 0
    if waiting:
        yield trie()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of the ids of each path, whose parts arrive in order."""
    current, digest = None, None
    out = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])
    for batch in batches:
        for path, ended in zip(batch.column("path").to_pylist(), batch.column("ended").to_pylist()):
            if path != current:
                if current is not None:
                    yield out()
                current, digest = path, hashlib.sha256(ended.encode())
            else:
                digest.update(b"," + ended.encode())
    if current is not None:
        yield out()


def _merged(shared: DataFrame) -> DataFrame:
    """Nodes that several shards may have, each once.

    The shards that have a node are neighbours.  So on the path of a shard's
    first conversation, the nodes down to some depth were in the shard before:
    their text, and each as a child, counts once too often.  And where the last
    conversation ends in a node that the next shard has too, it is no leaf yet.
    """
    spread = shared.groupBy("path").agg(F.min("shard").alias("from_shard"), F.max("shard").alias("to_shard"))
    rows = shared.join(spread, "path")
    again = F.col("on_first") & (F.col("from_shard") < F.col("shard"))
    shard, below = Window.partitionBy("shard"), Window.partitionBy("shard").orderBy(F.desc("depth"))
    last = F.max(F.when(F.col("on_last"), F.struct("depth", F.col("to_shard") > F.col("shard")))).over(shard)
    rows = rows.select(
        "*",
        F.when(again, F.sum(F.when(again, F.col("chars"))).over(below)).otherwise(0).alias("text_again"),
        (again & (F.max(F.when(again, F.col("depth"))).over(shard) > F.col("depth"))).cast("long").alias("child_again"),
        (F.col("on_last") & last["col2"]).cast("long").alias("no_leaf"),
    )
    merged = rows.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("parent_path").alias("parent_path"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - F.coalesce("child_again", F.lit(0))).alias("n_children"),
        F.sum(F.col("n_leaves") - F.col("no_leaf")).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.col("text_again")).alias("saved_tokens"),
    )
    ended = shared.where("ended is not null").select("path", "shard", "ended")
    digests = ended.repartition("path").sortWithinPartitions("path", "shard").mapInArrow(_digests, "path binary, ends_sha256 string")
    return merged.join(digests, "path", "left").fillna({"ends_sha256": _sha256("")})


def prefix_trie(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct opening of the conversations, from the empty one to whole conversations.

    Takes rows as ``turn_sequences`` returns them; a conversation may have no
    turns.  A node stands for all conversations that start with its turns, its
    members, and is named by the smallest member and its depth.  Returns
    conv_id, depth, the parent's conv_id, the numbers of members, of children
    and of childless nodes in its subtree, the characters that storing each
    shared turn of the subtree once would save, and a digest of the ids of the
    conversations that end in it.  Without conversations there are no nodes.
    """
    scratch = Scratch(sequences.sparkSession, "prefix-trie")
    turns = F.coalesce("turns", F.array().cast("array<struct<key: binary, chars: int>>"))
    rows = scratch.store(sequences.select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns")), "sequences")
    order = ["turns.key", "conv_id"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    nodes = scratch.store(sorted_rows.mapInArrow(lambda batches: _shards(batches, shard_turns), SHARD_NODE), "nodes")
    merged = scratch.store(_merged(nodes.where("path is not null")), "merged")

    columns = [c.split()[0] for c in NODE.split(", ")]
    whole = nodes.where("path is null")
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.where("parent_path is not null").drop("parent_conv_id").join(parents, "parent_path")
    upper = merged.where("depth > 0").join(parents, "parent_path")
    root = merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    out = whole.where("parent_path is null").select(*columns)
    for part in (below, upper, root):
        out = out.unionByName(part.select(*columns))
    return out

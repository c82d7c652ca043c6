"""Near-duplicate documents: an exact similarity join on sets of word shingles.

A document's set holds its distinct runs of five words (A-Z lower-cased).
Two documents are linked when the Jaccard similarity of their sets is at
least 0.75, and documents reachable over links form one group.

The join is size-aware.  Elements are ordered from rare to common over the
whole corpus, and two similar sets must share some of their rarest elements:

* a *small* set emits every two-element subset of its rarest elements, so two
  small sets meet only if they share two rare elements;
* a *large* set would have too many subsets, so its rarest elements are looked
  up in inverted lists;
* the boundary between small and large is the size at which subsets and list
  entries add up to the fewest rows over the whole corpus.

Elements that occur in one document only are dropped before anything is
joined, which settles most documents.  Documents with equal sets are one
class.  Where many classes meet in one list, each is first compared with a
few of the others; only classes that are not yet in one group are then all
compared with each other, so large groups of copies cost a few comparisons
per copy, not one per pair, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.scratch import Scratch
from skyledger.llm.words import LOWER, SPACED, Words, chunks, columns_of, joined, mix, one_list, parts_by_group, running

SHINGLE_WORDS = 5
#: Similarity threshold in hundredths.
SIMILARITY = 75
#: Elements are hashed to 48 bits; chance matches stay rare inside a pair of sets, and only pairs decide.
CODE_BITS = 48
#: Text bytes whose elements one grouping task takes.
PART_BYTES = 12 << 20
LEAST_PARTS = 256
#: Sets that each set of a list is compared with first.
LEADERS = 3
#: Open pairs per member from which a list is compared in blocks.
CROWDED = 16
#: Elements in one block of sets.
BLOCK_CODES = 4 << 20

_SPREAD = "part int, chunk long, low binary, high binary, step binary, times binary, ids array<long>, versions array<long>, sizes array<long>, digests array<long>, again array<long>"
_SHARED = "chunk long, text binary, low binary, high binary, spread binary, ids array<long>, versions array<long>, sizes array<long>, digests array<long>, again array<long>"
_SETS = "doc_id long, version long, n_shingles long, node long, rare int, codes array<long>"


def shingle_codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, code) of each distinct shingle of each text, in order of text.

    A text of one to four words has its whole word sequence as its one shingle.
    """
    hashes = words.hashes()
    at, codes = words.windows(SHINGLE_WORDS, hashes)
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE_WORDS))
    texts = np.concatenate([words.text[at], short]).astype(np.uint64)
    codes = np.concatenate([codes, words.whole(hashes)[short]])
    keys = np.sort(texts << np.uint64(CODE_BITS) | codes >> np.uint64(64 - CODE_BITS))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys >> np.uint64(CODE_BITS)).astype(np.int64), keys & np.uint64((1 << CODE_BITS) - 1)


def _spread(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Deal the distinct shingles of each chunk of texts out by their codes, a few bytes each.

    Of the texts in a chunk that have the same shingle, one refers to it for
    all; the others wait for the answer in the list ``again``.  So a shingle
    that a large part of the corpus has costs one reference per chunk.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, data, offsets in chunks(batch.column("text")):
            number += 1
            words = Words(data, offsets, SPACED, LOWER)
            texts, codes = shingle_codes(words)
            edges = np.searchsorted(texts, np.arange(len(offsets)))
            mixed = running(mix(codes))
            digests = (mixed[edges[1:]] - mixed[edges[:-1]]).view(np.int64)
            order = np.argsort(codes)
            new = np.ones(len(order), bool)
            new[1:] = codes[order[1:]] != codes[order[:-1]]
            times = np.diff(np.append(np.flatnonzero(new), len(order)))
            again = texts[order[~new]].astype(np.uint64) << np.uint64(CODE_BITS) | codes[order[~new]]
            texts, codes = texts[order[new]], codes[order[new]]
            part, rest = (codes % np.uint64(parts)).astype(np.int64), codes // np.uint64(parts)
            blobs = parts_by_group(
                part,
                parts,
                low=rest.astype(np.uint32),
                high=(rest >> np.uint64(32)).astype(np.uint8),
                step=texts.astype(np.uint16),
                times=times.astype(np.uint16),
            )
            rows = len(blobs["part"])
            yield columns_of(_SPREAD, rows, chunk=pa.array(np.full(rows, number)), **blobs)
            yield columns_of(
                _SPREAD,
                1,
                part=pa.array([number % parts], pa.int32()),
                chunk=pa.array([number]),
                ids=one_list(batch.column("doc_id").slice(first, len(offsets) - 1), 1),
                versions=one_list(batch.column("version").slice(first, len(offsets) - 1), 1),
                sizes=one_list(pa.array(np.diff(edges)), 1),
                digests=one_list(pa.array(digests), 1),
                again=one_list(pa.array(again.view(np.int64)), 1),
            )


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """Of the shingles dealt to one part, those of two texts or more, sent back to their chunks."""
    listed = table.filter(table["ids"].is_valid())
    blobs = table.filter(table["low"].is_valid())
    out = [columns_of(_SHARED, len(listed), chunk=listed["chunk"].combine_chunks(), **{n: listed[n].combine_chunks().cast(pa.list_(pa.int64())) for n in ("ids", "versions", "sizes", "digests", "again")})]
    if len(blobs):
        low, high = joined(blobs["low"], "u4"), joined(blobs["high"], "u1")
        text = joined(blobs["step"], "u2")
        lengths = np.array([len(x.as_buffer()) // 4 for c in blobs["low"].chunks for x in c])
        source = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        codes = high.astype(np.uint64) << np.uint64(32) | low
        order = np.argsort(codes)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(codes[order]) > 0]))
        texts = np.add.reduceat(joined(blobs["times"], "u2")[order], starts, dtype=np.int64)
        often = np.repeat(texts, np.diff(np.append(starts, len(order))))
        order, often = order[often > 1], often[often > 1]
        part = np.uint64(table["part"][0].as_py())
        whole = codes[order] * np.uint64(parts) + part
        back = parts_by_group(
            source[order],
            len(lengths),
            text=text[order],
            low=whole.astype(np.uint32),
            high=(whole >> np.uint64(32)).astype(np.uint16),
            spread=np.minimum(often, 65535).astype(np.uint16),
        )
        chunk = blobs["chunk"].to_numpy()[back.pop("part").to_numpy()]
        out.append(columns_of(_SHARED, len(chunk), chunk=pa.array(chunk), **back))
    return pa.Table.from_batches(out)


def _sets(table: pa.Table) -> pa.Table:
    """One row per text of a chunk, with its shared shingles from rare to common.

    ``rare`` counts the shared elements among those that a partner must meet:
    of n elements, a partner holds at least 75 %, so it shares one of any
    quarter of them and one more.  Texts that cannot have a partner get an
    empty list.
    """
    listed = table.filter(table["ids"].is_valid())
    ids, versions, sizes, digests = (listed[n].combine_chunks().flatten() for n in ("ids", "versions", "sizes", "digests"))
    n = sizes.to_numpy()
    text = joined(table["text"], "u2").astype(np.int64)
    codes = joined(table["high"], "u2").astype(np.int64) << 32 | joined(table["low"], "u4")
    often = joined(table["spread"], "u2").astype(np.int64)
    again = listed["again"].combine_chunks().flatten().to_numpy().view(np.uint64)
    same = (again & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)
    order = np.argsort(codes)
    often = np.concatenate([often, often[order[np.searchsorted(codes, same, sorter=order)]]])
    text = np.concatenate([text, (again >> np.uint64(CODE_BITS)).astype(np.int64)])
    codes = np.concatenate([codes, same])
    order = np.argsort(codes, kind="stable")
    order = order[np.argsort((text << 16 | often)[order], kind="stable")]
    text, codes, often = text[order], codes[order], often[order]
    shared = np.bincount(text, minlength=len(n))
    need = -(-SIMILARITY * n // 100)
    rare = np.where((n > 0) & (shared >= need), np.maximum(0, n - need + 1 - (n - shared)), 0)
    keep = np.repeat(rare > 0, shared)
    lists = pa.ListArray.from_arrays(pa.array(running(np.where(rare > 0, shared, 0)), pa.int32()), pa.array(codes[keep]))
    return pa.table(
        {"doc_id": ids, "version": versions, "n_shingles": sizes, "node": digests, "rare": pa.array(rare, pa.int32()), "codes": lists}
    )


def _parts(documents: DataFrame) -> int:
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_PARTS, -(-size // PART_BYTES))


def _boundary(sets: DataFrame) -> int:
    """Largest size treated as small: the least subsets written plus list entries written and read."""
    step = F.floor(F.log2("n_shingles") * 4)
    rare = F.col("rare").cast("long")
    steps = sets.groupBy(step.alias("step")).agg(
        F.max("n_shingles").alias("top"), F.sum(rare * (rare + 1) / 2).alias("subsets"), F.sum(rare).alias("entries")
    )
    rows = sorted(steps.collect(), key=lambda r: r["step"])
    best, boundary = sum(r["entries"] for r in rows), 0
    for k, row in enumerate(rows):
        listed = sum(r["entries"] for r in rows if 100 * r["top"] > SIMILARITY * row["top"])
        cost = sum(r["subsets"] for r in rows[: k + 1]) + (listed if k + 1 < len(rows) else 0)
        if cost <= best:
            best, boundary = cost, row["top"]
    return boundary


def _signatures(sets: DataFrame, boundary: int) -> DataFrame:
    """(sig, node, n_shingles): what two similar sets have in common at least once."""
    subsets = F.expr(
        "flatten(transform(sequence(1, rare), i -> transform(slice(codes, i + 1, rare + 1 - i), y -> xxhash64(codes[i - 1], y))))"
    )
    small = sets.where(F.col("n_shingles") <= boundary).select(F.explode(subsets).alias("sig"), "node", "n_shingles")
    large = sets.where(100 * F.col("n_shingles") > SIMILARITY * F.lit(boundary)).select(
        F.explode(F.slice("codes", 1, F.col("rare"))).alias("sig"), "node", "n_shingles"
    )
    return small.union(large)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("codes").alias(f"codes_{name}"))
    both = F.size(F.array_intersect("codes_a", "codes_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * both >= SIMILARITY * (F.col("n_a") + F.col("n_b") - both))
        .select("a", "b")
    )


def _open_lists(signatures: DataFrame, groups: DataFrame) -> DataFrame:
    """The signatures' rows, with their groups, where one signature still joins several groups."""
    placed = signatures.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("sig").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return placed.join(several.select("sig"), "sig", "left_semi")


def _crowded(lists: DataFrame) -> DataFrame:
    """(sig, largest): lists with far more pairs left to compare than members, and their largest group."""
    inside = lists.groupBy("sig", "component").agg(F.count("*").alias("n"))
    per_list = inside.groupBy("sig").agg(
        F.sum("n").alias("members"), F.sum(F.col("n") * F.col("n")).alias("within"), F.max(F.struct("n", "component")).alias("most")
    )
    apart = F.col("members") * F.col("members") - F.col("within")
    return per_list.where(apart > CROWDED * F.col("members")).select("sig", F.col("most.component").alias("largest"))


def _fits(a: str, b: str) -> Column:
    """Whether two sizes are close enough for the sets to be similar."""
    return (100 * F.col(a) >= SIMILARITY * F.col(b)) & (100 * F.col(b) >= SIMILARITY * F.col(a))


def _pairs_with_leaders(lists: DataFrame) -> DataFrame:
    """Each set paired with a few sets that are the same for everyone in its list."""
    drawn = [F.min(F.struct(F.xxhash64("node", F.lit(k)).alias("draw"), "node", "n_shingles")) for k in range(LEADERS)]
    leaders = lists.groupBy("sig").agg(F.array(*drawn).alias("leaders")).select("sig", F.explode("leaders").alias("l"))
    leaders = leaders.select("sig", F.col("l.node").alias("a"), F.col("l.n_shingles").alias("n")).distinct()
    met = lists.join(leaders, "sig").where((F.col("node") != F.col("a")) & _fits("n_shingles", "n"))
    return met.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def _pairs_left(lists: DataFrame) -> DataFrame:
    """All pairs of sets from different groups that share a signature."""
    side = lambda name: lists.select(
        "sig", F.col("node").alias(name), F.col("component").alias(f"c_{name}"), F.col("n_shingles").alias(f"n_{name}")
    )
    apart = (F.col("c_a") < F.col("c_b")) & _fits("n_a", "n_b")
    return side("a").join(side("b"), "sig").where(apart).select("a", "b").distinct()


def _compared(block: pa.Table) -> pa.Table:
    """Similar pairs (a, b) of strays and other sets, by counting common elements over inverted lists."""
    queries, others = block.filter(block["stray"]), block.filter(pc.invert(block["stray"]))

    def flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        codes = table["codes"].combine_chunks()
        return table["node"].to_numpy(), table["n_shingles"].to_numpy(), codes.flatten().to_numpy(), codes.value_lengths().to_numpy()

    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(queries) and len(others):
        node_a, size_a, codes, lengths = flat(queries)
        order = np.argsort(codes)
        codes, owner = codes[order], np.repeat(np.arange(len(node_a)), lengths)[order]
        node_b, size_b, probes, lengths = flat(others)
        low, high = np.searchsorted(codes, probes), np.searchsorted(codes, probes, side="right")
        edges, read = running(lengths), running(high - low)
        row = 0
        while row < len(node_b):
            budget = read[edges[row]] + (4 << 20)
            last = max(row + 1, min(row + 1 + (8 << 20) // len(node_a), int(np.searchsorted(read[edges], budget, side="right")) - 1))
            span = slice(edges[row], edges[last])
            count = (high - low)[span]
            at = np.arange(count.sum()) - np.repeat(running(count)[:-1], count) + np.repeat(low[span], count)
            probe = np.repeat(np.repeat(np.arange(last - row), lengths[row:last]), count)
            both = np.bincount(probe * len(node_a) + owner[at], minlength=(last - row) * len(node_a)).reshape(last - row, -1)
            b, a = np.nonzero(both * (100 + SIMILARITY) >= SIMILARITY * (size_b[row:last, None] + size_a[None, :]))
            found_a.append(node_a[a])
            found_b.append(node_b[row:last][b])
            row = last
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _links_in_crowds(lists: DataFrame, crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of the sets outside the largest group of a crowded list, with any set of such lists.

    Two sets of different groups are never both in the largest, so this meets
    every pair.  Both sides are dealt out in blocks of bounded size.
    """
    met = lists.join(crowded, "sig").groupBy("node").agg(F.max(F.col("component") != F.col("largest")).alias("stray"))
    members = sets.join(met, "node").select("node", "n_shingles", "codes", "stray", F.size("codes").alias("n"))
    total = members.agg(F.sum(F.when(F.col("stray"), F.col("n"))), F.sum("n")).first()
    across, down = (int((x or 0) // BLOCK_CODES) + 1 for x in total)
    block = lambda n, salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    members = members.select("node", "n_shingles", "codes", "stray")
    queries = members.where("stray").withColumn("x", block(across, 1)).withColumn("y", every(down))
    others = members.withColumn("stray", F.lit(False)).withColumn("x", every(across)).withColumn("y", block(down, 2))
    return queries.unionByName(others).groupBy("x", "y").applyInArrow(_compared, "a long, b long")


def _groups(scratch: Scratch, signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of all sets that have a similar one.

    First each set is compared with a few sets of its lists, which joins most
    of a group of copies.  Then every pair is compared that shares a list but
    no group, so no link between groups is missed.
    """
    leading = scratch.store(_links(_pairs_with_leaders(signatures), sets), "links")
    groups = scratch.store(connected_components(scratch, leading), "groups")
    lists = scratch.store(_open_lists(signatures, groups), "open")
    crowded = scratch.store(_crowded(lists), "crowded")
    rest = _links(_pairs_left(lists.join(crowded, "sig", "left_anti")), sets)
    more = scratch.store(rest.union(_links_in_crowds(lists, crowded, sets)), "links")
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    merged = scratch.store(connected_components(scratch, known.union(more)), "groups")
    scratch.drop(leading, groups, lists, crowded, more)
    return merged


def _version(text: Column) -> Column:
    """A hash of the text, which tells rows that repeat a doc_id apart."""
    return F.xxhash64(text.cast("string"))


def _placed(documents: DataFrame) -> DataFrame:
    """``near_duplicates`` with the ``version`` of each row's text."""
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _version(F.col("text")).alias("version")
    )
    parts = _parts(texts)
    rows = scratch.store(
        texts.mapInArrow(lambda batches: _spread(batches, parts), _SPREAD)
        .groupBy("part")
        .applyInArrow(lambda table: _shared(table, parts), _SHARED)
        .groupBy("chunk")
        .applyInArrow(_sets, _SETS),
        "rows",
    )
    sets = scratch.store(rows.where("rare > 0").dropDuplicates(["node"]), "sets")
    signatures = scratch.store(_signatures(sets, _boundary(sets)), "signatures")

    groups = _groups(scratch, signatures, sets)
    scratch.drop(signatures, sets)

    placed = rows.select("doc_id", "version", "n_shingles", "node").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    least = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    filled = placed.where("n_shingles > 0").join(least, "component").select("doc_id", "version", "n_shingles", "component_id")
    return filled.union(placed.where("n_shingles = 0").select("doc_id", "version", "n_shingles", F.col("doc_id").alias("component_id")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id of the row's group.  A NULL or
    wordless text has no shingles, is linked with nothing and is its own
    group.  Rows that repeat a doc_id are kept and judged by their own texts;
    a NULL doc_id never names a group unless the whole group has none.  Other
    columns are ignored.
    """
    return _placed(documents).drop("version")


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one document left of each group of near-duplicates.

    The document with the group's smallest doc_id stays.  Documents without
    words or without a doc_id stay; exactly repeated rows are one document.
    Rows that share a doc_id but not their text are judged one by one.
    """
    dropped = _placed(documents).where("doc_id <> component_id").select("doc_id", "version").distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _version(F.col("text")).alias("version"))
    # Repeated rows are found on the keys of the join, so texts are shuffled and sorted once.
    kept = rows.join(dropped.hint("merge"), ["doc_id", "version"], "left_anti").dropDuplicates(["doc_id", "version"])
    return kept.select("row.*")

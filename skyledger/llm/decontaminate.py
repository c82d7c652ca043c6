"""Benchmark decontamination with suffix arrays over the training texts.

The training texts are cut into shards that fit in memory.  Each shard gets a
suffix array over its words.  Every suffix of every benchmark item is looked up
in it by binary search, which yields the longest verbatim matches of ten words
or more, and where they lie in the document and in the item.

A benchmark of a few megabytes goes to every task as it is.  A larger one is
cut into blocks, and each pair of a shard and a block is searched by a task of
its own, so neither has to fit in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch
from skyledger.llm.words import ALPHANUMERIC, CHUNK_BYTES, LOWER, Words, chunks, running

WINDOW_WORDS = 10
#: Bytes of benchmark text that one task searches for at once.
BLOCK_BYTES = 4 << 20
#: Bytes of training text that one task searches for a block of a large benchmark.
SHARD_BYTES = 64 << 20

_MATCHES = "n_words long, matches array<struct<start: long, length: long, item: string, item_start: long>>"


def suffix_array(values: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``values`` in the order of the sequences that start there, compared over ``depth`` values at least."""
    order, ranks, seen = np.argsort(values), values, 1
    while True:
        ordered = ranks[order]
        steps = np.concatenate([[1], ordered[1:] != ordered[:-1]])[: len(order)]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(steps)
        if seen >= depth:
            return order
        bits = int(len(values)).bit_length()
        key = ranks.copy()
        for k in range(1, 63 // bits):
            key <<= bits
            if k * seen < len(ranks):
                key[: len(ranks) - k * seen] |= ranks[k * seen :]
        seen *= 63 // bits
        ranks, order = key, np.argsort(key)


def occurrences(values: np.ndarray, order: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end rank in the suffix array of the suffixes that start with each row of ``queries``."""
    length = queries.shape[1]
    padded = np.concatenate([values, np.zeros(length, values.dtype)])

    def bound(after: bool) -> np.ndarray:
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
        for _ in range(int(len(order)).bit_length()):
            middle = np.minimum((low + high) // 2, len(order) - 1)
            there = padded[order[middle][:, None] + np.arange(length)]
            differs = there != queries
            at = np.argmax(differs, axis=1)
            rows = np.arange(len(queries))
            less = np.where(differs[rows, at], there[rows, at] < queries[rows, at], after)
            active = low < high
            low, high = np.where(active & less, middle + 1, low), np.where(active & ~less, middle, high)
        return low

    return bound(False), bound(True)


def item_windows(texts: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length: (item, first word, word hashes) of the start of each suffix; an item of fewer than ten words has one."""
    found: dict[int, list] = {}
    for first, data, offsets in chunks(texts):
        words = Words(data, offsets, ALPHANUMERIC, LOWER)
        hashes = words.hashes()
        at, _ = words.windows(WINDOW_WORDS, hashes)
        if len(at):
            item = words.text[at]
            found.setdefault(WINDOW_WORDS, []).append((first + item, at - words.first[item], hashes[at[:, None] + np.arange(WINDOW_WORDS)]))
        for item in np.flatnonzero((words.count > 0) & (words.count < WINDOW_WORDS)):
            span = hashes[words.first[item] : words.first[item + 1]]
            found.setdefault(len(span), []).append((np.array([first + item]), np.array([0]), span[None, :]))
    return {n: tuple(np.concatenate(x) for x in zip(*parts)) for n, parts in found.items()}


def longest_matches(words: Words, wanted: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Rows of first word, length, item and first word in the item, one column per match, by first word.

    A match that lies within a longer one of the same item is left out.
    """
    hashes = words.hashes()
    order = suffix_array(hashes, WINDOW_WORDS) if len(hashes) and wanted else None
    found = [np.zeros((4, 0), np.int64)]
    for length, (item, item_start, queries) in wanted.items() if order is not None else ():
        low, high = occurrences(hashes, order, queries)
        count = high - low
        at = order[np.arange(count.sum()) - np.repeat(running(count)[:-1], count) + np.repeat(low, count)]
        hits = np.stack([at, np.repeat(item, count), np.repeat(item_start, count)])
        hits = hits[:, at + length <= words.first[1:][words.text[at]]]
        # Starts that follow each other in the document and in the item are one match.
        at, item, item_start = hits[:, np.lexsort((hits[0], hits[0] - hits[2], hits[1]))]
        goes_on = (np.diff(at) == 1) & (np.diff(item_start) == 1) & (np.diff(item) == 0)
        begins = np.flatnonzero(np.concatenate([[True], ~goes_on])[: len(at)])
        steps = np.diff(np.append(begins, len(at)))
        found.append(np.stack([at[begins], steps - 1 + length, item[begins], item_start[begins]]))
    found = np.concatenate(found, axis=1)
    start, length, item, item_start = found = found[:, np.lexsort((found[3], -found[1], found[0], found[2]))]
    reach = item * (len(hashes) + 1) + start + length
    found = found[:, np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])[: len(reach)]]
    return found[:, np.lexsort((found[2], found[0]))]


def _search(batches: Iterator[pa.RecordBatch], ids: list, texts: list) -> Iterator[pa.RecordBatch]:
    """The first column of each batch with the matches of the items in its ``text``."""
    wanted = item_windows(pa.array(texts, pa.string()))
    names = pa.array(ids, pa.string())
    # As much text as there is to look for, so that the lookups stay in proportion to the text.
    size = max(CHUNK_BYTES, sum(map(len, texts)))
    for batch in batches:
        for first, data, offsets in chunks(batch.column("text"), size):
            words = Words(data, offsets, ALPHANUMERIC, LOWER)
            start, length, item, item_start = longest_matches(words, wanted)
            text = words.text[start]
            parts = [pa.array(start - words.first[text]), pa.array(length), names.take(pa.array(item)), pa.array(item_start)]
            matches = pa.StructArray.from_arrays(parts, ["start", "length", "item", "item_start"])
            edges = pa.array(running(np.bincount(text, minlength=len(words.count))), pa.int32())
            found = [batch.column(0).slice(first, len(words.count)), pa.array(words.count.astype(np.int64)), pa.ListArray.from_arrays(edges, matches)]
            yield pa.RecordBatch.from_arrays(found, [batch.schema.names[0], "n_words", "matches"])


def _search_pair(shard: pa.Table, block: pa.Table) -> pa.Table:
    found = _search(shard.select(["number", "text"]).to_batches(), block["id"].to_pylist(), block["text"].to_pylist())
    kinds = [("start", pa.int64()), ("length", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())]
    return pa.Table.from_batches(found, pa.schema([("number", pa.int64()), ("n_words", pa.int64()), ("matches", pa.list_(pa.struct(kinds)))]))


def _search_in_blocks(rows: DataFrame, items: DataFrame, blocks: int) -> DataFrame:
    """``rows`` (row, text) with the matches of a benchmark too large for one task."""
    rows = Scratch(rows.sparkSession, "decontaminate").store(rows.withColumn("number", F.monotonically_increasing_id()), "texts")
    shards = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // SHARD_BYTES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n, *columns: F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")
    texts = rows.select("number", "text", place(shards, "number").alias("shard"), every(blocks).alias("block"))
    wanted = items.select("id", "text", place(blocks, "id", "text").alias("block"), every(shards).alias("shard"))
    pairs = texts.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block"))
    found = pairs.applyInArrow(_search_pair, f"number long, {_MATCHES}").groupBy("number")
    found = found.agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches"))
    return rows.select("number", "row").join(found, "number").select("row", "n_words", "matches")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, keep: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The longest passages that each document shares with items of a benchmark (item_id, text).

    A passage is ten consecutive words of an item or more, or a shorter item as
    a whole; words are letters and digits, A-Z lower-cased.  Returns the columns
    ``keep`` as the struct ``row``, n_words and ``matches``: first word and
    length in the document, item_id as a string and first word in the item.
    NULL and empty texts have no words and match nothing; an item without
    item_id matches without a name; repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text") + 40)).first()[0] or 1) // block_bytes)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text").cast("string").alias("text"))
    if blocks > 1:
        return _search_in_blocks(rows, items, blocks)
    # At most BLOCK_BYTES, as just counted.
    listed = items.collect()
    ids, texts = [r["id"] for r in listed], [r["text"] for r in listed]
    schema = rows.select("row", F.lit(0).cast("long").alias("n_words"), F.array().cast(_MATCHES.partition("matches ")[2]).alias("matches")).schema
    return rows.mapInArrow(lambda batches: _search(batches, ids, texts), schema)


def words_covered(matches: str) -> Column:
    """Number of words that lie in at least one of the matches, which are sorted by their first word."""
    end = lambda m: m["start"] + m["length"]
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    add = lambda so_far, m: F.struct(
        (so_far["n"] + F.greatest(F.lit(0), end(m) - F.greatest(m["start"], so_far["upto"]))).alias("n"), F.greatest(so_far["upto"], end(m)).alias("upto")
    )
    return F.aggregate(matches, zero, add, lambda total: total["n"])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256 (of the item_ids, comma-joined), ``contaminated`` and the matches."""
    found = benchmark_matches(documents, benchmark, ["doc_id"])
    items = F.array_sort(F.array_distinct(F.array_compact("matches.item")))
    return found.select("row.doc_id", "n_words", words_covered("matches").alias("n_hit"), items.alias("items"), "matches").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches",
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a passage of the benchmark; all columns are kept."""
    return benchmark_matches(documents, benchmark, documents.columns).where(F.size("matches") == 0).select("row.*")

"""Passages that occur in several documents, found with suffix trees over parts of the corpus.

A passage is a run of 50 words or more.  Trees over every suffix of a large
corpus would be many times its size, so only the suffixes at *anchors* are
kept: of each 50-word window, the place whose next eight words have the
smallest hash.  Equal windows have their anchor at the same place, so no
repeat is missed.

1. The eight-word prefixes of all anchors are counted.  Those that occur once
   cannot lie in a repeat and go no further.
2. The others are dealt out by prefix, each with the words of its windows, into
   groups that fit in memory.  A prefix too common for one group is made longer:
   its windows are dealt out one by one, by all their words.
3. Each group sorts its suffixes and finds the words that neighbours have in
   common, which gives the nodes of the subtree, and likewise for the words
   before the anchors, read backwards.  A node of each, 50 words deep together,
   is a passage; the widest stretch around an anchor that an earlier document
   also has is a maximal repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import SPACED, Words, chunks, columns_of, joined, one_list, parts_by_group, running

WINDOW_WORDS = 50
PREFIX_WORDS = 8
#: Most words of a window that lie before its anchor.
BEFORE = WINDOW_WORDS - PREFIX_WORDS
#: Text bytes whose suffixes one group holds, and the least number of groups.
GROUP_BYTES = 16 << 20
LEAST_GROUPS = 128
#: Suffixes with one prefix from which the prefix is made longer.
COMMON = 1 << 17
#: Suffixes that leave a task at once.
BATCH_SUFFIXES = 1 << 17

_PREFIXES = "part int, chunk long, code binary, times binary, which binary, ids array<long>, versions array<long>, anchors array<long>"
_SEEN = "chunk long, part int, seen binary, which binary, ids array<long>, versions array<long>, anchors array<long>"
_SHARED = "doc_id long, version long, seen binary"
_SUFFIXES = "part int, words binary, length binary, before binary, at binary, doc binary, version binary, settled boolean"
_REPEATS = "doc_id long, version long, first long, last long"


def anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word, hash of its prefix, first window, last window) of each anchor, in order of text."""
    starts, _ = words.windows(WINDOW_WORDS, hashes)
    at, prefixes = words.windows(PREFIX_WORDS, hashes)
    # The upper half is the hash, the lower the place: of equal prefixes in a window the first counts.
    least = np.full(len(words.start) + WINDOW_WORDS, np.iinfo(np.uint64).max)
    least[at] = prefixes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    covered = 1
    while covered < BEFORE + 1:
        step = min(covered, BEFORE + 1 - covered)
        least[:-step] = np.minimum(least[:-step], least[step:])
        covered += step
    owner = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    anchor, first, windows = np.unique(owner, return_index=True, return_counts=True)
    return anchor, prefixes[np.searchsorted(at, anchor)], starts[first], starts[first + windows - 1] if len(first) else first


def _prefixes(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Deal the distinct prefixes of each chunk of texts out, a few bytes each.

    The list of the chunk's texts goes along, with the place of each anchor's
    prefix among the answers (``which``).
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, data, offsets in chunks(batch.column("text")):
            number += 1
            words = Words(data, offsets, SPACED)
            anchor, prefixes, *_ = anchors(words, words.hashes())
            distinct, which, times = np.unique(prefixes, return_inverse=True, return_counts=True)
            part = (distinct % np.uint64(groups)).astype(np.int64)
            place = np.empty(len(part), np.uint32)
            place[np.argsort(part, kind="stable")] = np.arange(len(part))
            code = (distinct // np.uint64(groups)).astype(np.uint32)
            blobs = parts_by_group(part, groups, code=code, times=np.minimum(times, 65535).astype(np.uint16))
            rows = len(blobs["part"])
            yield columns_of(_PREFIXES, rows, chunk=pa.array(np.full(rows, number)), **blobs)
            texts = len(offsets) - 1
            yield columns_of(
                _PREFIXES,
                1,
                part=pa.array([number % groups], pa.int32()),
                chunk=pa.array([number]),
                which=pa.array([place[which].tobytes()], pa.binary()),
                ids=one_list(batch.column("doc_id").slice(first, texts), 1),
                versions=one_list(batch.column("version").slice(first, texts), 1),
                anchors=one_list(pa.array(np.bincount(words.text[anchor], minlength=texts)), 1),
            )


def _seen(group: pa.Table, common: int) -> pa.Table:
    """For each prefix dealt to a group: 0 if it occurs once, 1 if more often, 2 if it is too common."""
    listed = group.filter(group["ids"].is_valid())
    blobs = group.filter(group["code"].is_valid())
    lists = {n: listed[n].combine_chunks().cast(pa.list_(pa.int64())) for n in ("ids", "versions", "anchors")}
    out = [columns_of(_SEEN, len(listed), chunk=listed["chunk"].combine_chunks(), which=listed["which"].combine_chunks(), **lists)]
    if len(blobs):
        _, prefix = np.unique(joined(blobs["code"], "u4"), return_inverse=True)
        times = np.bincount(prefix, joined(blobs["times"], "u2"))[prefix]
        seen = (times > 1).astype(np.uint8) + (times > common)
        ends = running(np.array([len(x.as_buffer()) // 4 for c in blobs["code"].chunks for x in c], np.int32))
        answers = pa.Array.from_buffers(pa.binary(), len(blobs), [None, pa.py_buffer(ends), pa.py_buffer(seen.astype(np.uint8))])
        out.append(columns_of(_SEEN, len(blobs), chunk=blobs["chunk"].combine_chunks(), part=blobs["part"].combine_chunks(), seen=answers))
    return pa.Table.from_batches(out)


def _shared(chunk: pa.Table) -> pa.Table:
    """The texts of a chunk with a prefix that occurs elsewhere, and the answer for each of their anchors."""
    listed = chunk.filter(chunk["ids"].is_valid())
    seen = joined(chunk.filter(chunk["part"].is_valid()).sort_by("part")["seen"], "u1")[joined(listed["which"], "u4")]
    ids, versions, counts = (listed[n].combine_chunks().flatten() for n in ("ids", "versions", "anchors"))
    ends = running(counts.to_numpy())
    some = np.diff(running((seen > 0).astype(np.int64))[ends]) > 0
    answers = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(seen)])
    return pa.table({"doc_id": ids, "version": versions, "seen": answers}).filter(pa.array(some))


def _has_earlier(passages: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller doc_id has the same passage."""
    later = np.zeros(len(passages), bool)
    if len(passages):
        order = np.argsort(passages)
        nodes = np.flatnonzero(np.concatenate([[True], np.diff(passages[order]) > 0]))
        earliest = np.repeat(np.minimum.reduceat(docs[order], nodes), np.diff(np.append(nodes, len(order))))
        later[order] = docs[order] > earliest
    return later


def _stretches(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each stretch, one after another."""
    return np.arange(length.sum()) + np.repeat(first - running(length)[:-1], length)


def _suffixes(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Deal the suffixes at shared anchors out by prefix, with the words of their windows.

    Of equal stretches in one chunk only the earliest document's goes; the
    others are settled here.
    """
    for batch in batches:
        ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
        for start, data, offsets in chunks(batch.column("text")):
            words = Words(data, offsets, SPACED)
            hashes = words.hashes()
            at, prefixes, first, last = anchors(words, hashes)
            seen = joined(pa.chunked_array([batch.column("seen").slice(start, len(offsets) - 1)]), "u1")
            windows = np.where(seen == 2, last - first + 1, seen)
            common = np.repeat(seen == 2, windows)
            begin = _stretches(first, windows)
            at, prefixes, last = (np.repeat(x, windows) for x in (at, prefixes, last))
            end = np.where(common, begin, last) + WINDOW_WORDS
            passages = words.spans(begin, end)
            part = (np.where(common, passages, prefixes) % np.uint64(groups)).astype(np.int64)
            text = words.text[at]
            docs = ids[start:][text]
            settled = _has_earlier(passages ^ (at - begin).astype(np.uint64), docs)
            codes = (hashes >> np.uint64(32)).astype(np.uint32)
            for done in (True, False):
                chosen = np.flatnonzero(settled == done)
                for low in range(0, len(chosen), BATCH_SUFFIXES):
                    rows = chosen[low : low + BATCH_SUFFIXES]
                    length = end[rows] - begin[rows]
                    blobs = parts_by_group(
                        part[rows],
                        groups,
                        length=length.astype(np.uint8),
                        before=(at - begin)[rows].astype(np.uint8),
                        at=(at - words.first[text])[rows].astype(np.uint32),
                        doc=docs[rows],
                        version=versions[start:][text[rows]],
                    )
                    if not done:
                        blobs["words"] = parts_by_group(np.repeat(part[rows], length), groups, w=codes[_stretches(begin[rows], length)])["w"]
                    count = len(blobs["part"])
                    yield columns_of(_SUFFIXES, count, settled=pa.array(np.full(count, done)), **blobs)


def _tree(words: np.ndarray, first: np.ndarray, length: np.ndarray, step: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and how many words each has in common with the one before.

    Each suffix is read from ``first`` in steps of 1 or -1, down to ``depth`` words.
    """
    column = np.arange(depth)
    inside = column < length[:, None]
    read = np.where(inside, words[np.where(inside, first[:, None] + step * column, 0)], 0).astype(">u4")
    order = np.argsort(read.view(f"S{4 * depth}").ravel(), kind="stable")
    read = read[order]
    differs = np.ones((len(read), depth + 1), bool)
    differs[1:, :depth] = read[1:] != read[:-1]
    return order, differs.argmax(axis=1)


def _nodes(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
    """The node at ``depth`` words above each suffix."""
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(common < depth)
    return node


def maximal_repeats(words: np.ndarray, length: np.ndarray, before: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words before the anchor, words from it on) of the widest repeat around each anchor.

    Anchor i has ``length[i]`` of the ``words``, ``before[i]`` of them in front.
    Only repeats of an earlier document's passages of 50 words or more count;
    where there is none both numbers are 0.
    """
    anchor = running(length)[:-1] + before
    after = length - before
    down = _tree(words, anchor, after, 1, WINDOW_WORDS)
    back = _tree(words, anchor - 1, before, -1, BEFORE)
    left, right = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    for n in range(BEFORE + 1):
        inside = np.flatnonzero((before >= n) & (after >= WINDOW_WORDS - n))
        passages = _nodes(*down, WINDOW_WORDS - n)[inside] * (len(length) + 1) + _nodes(*back, n)[inside]
        later = inside[_has_earlier(passages, docs[inside])]
        left[later] = n
        right[later] = np.maximum(right[later], WINDOW_WORDS - n)
    return left, right


def _repeats(group: pa.Table) -> pa.Table:
    """The maximal repeats of one group, as word spans of their documents."""
    out = []
    for done in (True, False):
        rows = group.filter(pc.equal(group["settled"], done))
        length, before = (joined(rows[n], "u1").astype(np.int64) for n in ("length", "before"))
        at, docs, versions = joined(rows["at"], "u4").astype(np.int64), joined(rows["doc"], "i8"), joined(rows["version"], "i8")
        left, right = (before, length - before) if done else maximal_repeats(joined(rows["words"], "u4"), length, before, docs)
        hit = right > 0
        out.append(pa.table({"doc_id": docs[hit], "version": versions[hit], "first": (at - left)[hit], "last": (at + right)[hit]}))
    return pa.concat_tables(out)


def _row_key() -> Column:
    """Names a text of a document; never NULL, so that both joins read one shuffle of the texts."""
    return F.concat_ws(":", "doc_id", "version")


def _texts(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("version")
    )
    return texts.withColumn("key", _row_key())


def repeated_spans(documents: DataFrame, common: int = COMMON) -> DataFrame:
    """(key, spans): the words of each document covered by passages of earlier ones.

    A passage is 50 words or longer and belongs to the smallest doc_id it
    occurs in.  ``spans`` lists first word and end (exclusive) of each repeat;
    they may overlap.  ``key`` joins the doc_id and a hash of the text, which
    tells rows that repeat a doc_id apart.  Documents without a doc_id neither
    lose nor claim a passage.  Prefixes of more than ``common`` suffixes are made
    longer.
    """
    texts = _texts(documents)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(LEAST_GROUPS, -(-size // GROUP_BYTES))
    shared = (
        texts.where("doc_id is not null")
        .select("doc_id", "text", "version")
        .mapInArrow(lambda batches: _prefixes(batches, groups), _PREFIXES)
        .groupBy("part")
        .applyInArrow(lambda group: _seen(group, common), _SEEN)
        .groupBy("chunk")
        .applyInArrow(_shared, _SHARED)
        .withColumn("key", _row_key())
        .dropDuplicates(["key"])
        .select("key", "seen")
    )
    repeats = (
        texts.join(shared.hint("merge"), "key")
        .select("doc_id", "text", "version", "seen")
        .mapInArrow(lambda batches: _suffixes(batches, groups), _SUFFIXES)
        .groupBy("part")
        .applyInArrow(_repeats, _REPEATS)
    )
    return repeats.groupBy(_row_key().alias("key")).agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of each text; what stays is joined by single spaces."""
    for batch in batches:
        spans = batch.column("spans")
        for first, data, offsets in chunks(batch.column("text")):
            words = Words(data, offsets, SPACED)
            here = spans.slice(first, len(words.count))
            counts = here.value_lengths().fill_null(0).to_numpy() // 2
            edges = here.flatten().to_numpy().reshape(-1, 2) + np.repeat(words.first[:-1], counts)[:, None]
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, edges[:, 0], 1)
            np.add.at(change, edges[:, 1], -1)
            gone = np.cumsum(change)[:-1] > 0
            # A kept word and the byte after it in its text, which becomes the space.
            change = np.zeros(len(data) + 2, np.int8)
            change[words.start[~gone]] = 1
            after = words.end + (words.end < offsets[1:][words.text])
            change[after[~gone]] -= 1
            keep = np.cumsum(change, dtype=np.int8)[: len(data)] > 0
            kept = np.where(words.inside, data, np.uint8(32))[keep]
            at = running(keep.astype(np.int64))[offsets]
            texts = [kept[a:b].tobytes().removesuffix(b" ") for a, b in zip(at[:-1], at[1:])]
            removed = running(gone.astype(np.int64))[words.first]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array(words.count.astype(np.int64)),
                    pa.array(np.diff(removed)),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )


def without_repeats(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """Each document with the passages it shares with earlier documents taken out.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined
    by one space) and, on request, that text as ``kept_text``.  A NULL text
    counts as empty.  Rows that repeat a doc_id are judged one by one and never
    against each other.  Other columns are ignored.
    """
    rows = _texts(documents).join(repeated_spans(documents).hint("merge"), "key", "left").select("doc_id", "text", "version", "spans")
    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    if with_text:
        return rows.mapInArrow(_cut, f"{columns}, kept_text string")
    return rows.mapInArrow(lambda batches: (b.select([0, 1, 2, 3]) for b in _cut(batches)), columns)

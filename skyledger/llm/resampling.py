"""Importance resampling of documents towards a target distribution.

Words, or runs of words, are hashed into buckets.  How much more often the
target has a bucket than the corpus is the bucket's gain, and a document's
weight is the sum of its features' gains.  A fixed random number for each
document, added to the weight, makes the highest scores a draw without
replacement whose odds follow the weights.

The draw needs no global sort: the scores are stored, and the lowest score
drawn is found by counting the rows above several thresholds at a time until
the number is exact.  Only the drawn rows are then sorted, to rank them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch
from skyledger.llm.tallies import tally
from skyledger.llm.words import ALPHANUMERIC, LOWER

PIECE_BYTES = 1 << 20
#: Thresholds tried by one count over all scores.
CUTS = 31
_FOLD = bytes(np.where(ALPHANUMERIC, LOWER, ord(" ")).astype(np.uint8))


def features(text: bytes | None, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, buckets of all runs of 1 to ``longest`` words) for each piece of about a megabyte of a text."""
    folded, start, before = (text or b"").translate(_FOLD), 0, []
    while start < len(folded):
        end = folded.find(b" ", start + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        words = folded[start:end].split()
        hashes = list(map(crc32, words))
        run = before + words
        for length in range(2, longest + 1):
            first = max(0, len(before) - length + 1)
            hashes += [crc32(b" ".join(run[i : i + length])) for i in range(first, len(run) - length + 1)]
        before = run[len(run) - longest + 1 :] if longest > 1 else []
        yield len(words), np.array(hashes, np.int64) % buckets
        start = end


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often the features of all ``texts`` fall into each bucket."""

    def count(batch: pa.RecordBatch, totals) -> None:
        for text in batch.column("text"):
            for _, found in features(text.as_py(), longest, buckets):
                totals("all")[:] += np.bincount(found, minlength=buckets)

    return tally(texts.select(F.col("text").cast("binary").alias("text")), count, buckets).get("all", np.zeros(buckets, np.int64))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed share in the target to that in the corpus, in whole thousandths."""
    in_corpus, in_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = [((t + 1) * (in_corpus + buckets)) / ((s + 1) * (in_target + buckets)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """A Gumbel-distributed number, in whole thousandths, fixed by seed and document."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _score(batches: Iterator[pa.RecordBatch], gains: np.ndarray, longest: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            n_words = n_features = weight = 0
            for words, found in features(text.as_py(), longest, len(gains)):
                n_words, n_features, weight = n_words + words, n_features + len(found), weight + int(gains[found].sum())
            rows.append((n_words, n_features, weight, weight + noise(doc_id, seed)))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight", "score"])


def among_first(rows: DataFrame, keys: list[str], wanted: int) -> Column:
    """Whether a row is one of the ``wanted`` that come first by the whole-number ``keys``; nothing is sorted.

    The keys have no NULLs and are distinct as a whole.  They are settled one by
    one: each count over the stored rows tells in which of 32 equal parts of the
    range the last wanted row lies.  Rows before a settled value are in, and
    those that share it go on to the next key.
    """
    ahead, tied = F.lit(False), F.lit(True)
    if wanted <= 0:
        return ahead
    for key in keys:
        low, high, there = rows.where(tied).agg(F.min(key), F.max(key), F.count("*")).first()
        if wanted >= there:
            break
        while low < high:
            cuts = sorted({low + (high - low) * i // (CUTS + 1) for i in range(1, CUTS + 1)})
            counts = rows.where(tied).agg(*[F.count_if(F.col(key) <= cut) for cut in cuts]).first()
            low = max([low, *[cut + 1 for cut, n in zip(cuts, counts) if n < wanted]])
            high = min([high, *[cut for cut, n in zip(cuts, counts) if n >= wanted]])
        before = tied & (F.col(key) < low)
        wanted -= rows.where(before).count()
        ahead, tied = ahead | before, tied & (F.col(key) == low)
    return ahead | tied


def ranked(rows: DataFrame, keys: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with their ``rank`` by ``keys``, from 1, through a range partitioning.

    A row's rank is its place in its partition plus the sizes of the partitions before.
    """
    place = F.monotonically_increasing_id()
    placed = scratch.store(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", place), "drawn")
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = [(p, sum(n for _, n in sizes[:i])) for i, (p, n) in enumerate(sizes)]
    starts = rows.sparkSession.createDataFrame(before, "part long, before long")
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    # One row per partition.
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", F.col("before") + within + 1)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, favouring those like ``target``.

    Both tables have a ``text``.  Returns a row per document: doc_id,
    n_features, weight, score, and the rank of those drawn.  Equal scores go by
    doc_id, a NULL doc_id last, and rows equal in both by their place in the
    table.  NULL and empty texts have no features, weigh 0 and are not drawn.
    Without a target the draw favours rare words.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "resampling")
    gains = bucket_gains(*[bucket_counts(t, longest, buckets) for t in (documents, target)])
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    scored = texts.mapInArrow(lambda batches: _score(batches, gains, longest, seed), schema)
    keys = {"by_score": -F.col("score"), "by_id": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "by_row": F.monotonically_increasing_id()}
    scored = scratch.store(scored.withColumns(keys).withColumn("eligible", F.col("n_words") >= least_words), "scored")
    eligible = scored.where("eligible")
    drawn = F.col("eligible") & among_first(eligible, list(keys), percent * eligible.count() // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    with_rank = ranked(scored.where(drawn), list(keys), scratch).select(*columns, "rank")
    return with_rank.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))

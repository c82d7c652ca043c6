"""Quality rules: text statistics and a likelihood ratio against trusted text.

Words and word pairs are hashed into a fixed number of slots.  Two multinomials
over the slots, one from trusted documents and one from the whole corpus, give
every word and pair a log-likelihood ratio, and their mean is the document's
score.  Text that looks no more like the trusted documents than the corpus
does by a fixed margin is rejected; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tallies import tally
from skyledger.llm.words import SPACED, Words, byte_class, chunks, per_text, running, span_hashes

SLOTS = 1 << 16
#: Lowest mean log-likelihood ratio of a document that is kept.
LEAST_RATIO = -0.1
LEAST_WORDS = 50
#: Trusted documents whose words are counted; their ids always fit into every task.
TRUSTED_DOCUMENTS = 50_000

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NOT_LINE_BREAK = ~byte_class((0x0A, 0x0A))


def slots_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every word and every pair of neighbouring words."""
    hashes = words.hashes()
    at, pairs = words.windows(2, hashes)
    return np.concatenate([words.text, words.text[at]]), np.concatenate([hashes, pairs]).astype(np.int64) & (SLOTS - 1)


def _keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return text.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)


def text_statistics(words: Words, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text: words, characters in words, symbols, repeated lines, words in repeated runs of three."""
    lines = Words(data, offsets, _NOT_LINE_BREAK)
    filled = running(words.inside.astype(np.int64))
    worded = filled[lines.end] > filled[lines.start]
    keys = np.sort(_keys(lines.text, span_hashes(data, lines.start, lines.end))[worded])
    again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48)

    at, runs = words.windows(3)
    keys = _keys(words.text[at], runs)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.concatenate([same, [False]])[: len(at)] | np.concatenate([[False], same])[: len(at)]]]
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + 3, -1)
    return {
        "n_words": words.count.astype(np.int64),
        "word_chars": per_text(words.inside & (data & 0xC0 != 0x80), offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(again.astype(np.int64), minlength=len(words.count)),
        "n_repeat_words": np.diff(running((np.cumsum(change)[:-1] > 0).astype(np.int64))[words.first]),
    }


def _count(batch: pa.RecordBatch, totals) -> None:
    trusted = batch.column("trusted").fill_null(False).to_numpy(zero_copy_only=False)
    for first, data, offsets in chunks(batch.column("text")):
        text, slots = slots_of(Words(data, offsets, SPACED))
        totals("corpus")[:] += np.bincount(slots, minlength=SLOTS)
        totals("trusted")[:] += np.bincount(slots[trusted[first + text]], minlength=SLOTS)


def likelihood_ratios(documents: DataFrame, trusted: DataFrame, sample: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """Log-likelihood ratio of each slot between trusted documents (doc_id) and all documents.

    Of more than ``sample`` trusted ids, those with the lowest hashes are used,
    so that the texts stay where they are.  The corpus side counts every document.
    """
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    marked = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).withColumn("trusted", F.lit(True))
    counts = tally(documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id", "left").select("text", "trusted"), _count, SLOTS)
    shares = [np.log((counts.get(k, np.zeros(SLOTS)) + 1) / (counts.get(k, np.zeros(SLOTS)).sum() + SLOTS)) for k in ("trusted", "corpus")]
    return shares[0] - shares[1]


def _judge(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in chunks(batch.column("text")):
            words = Words(data, offsets, SPACED)
            found = text_statistics(words, data, offsets)
            text, slots = slots_of(words)
            total = np.bincount(text, ratios[slots], minlength=len(words.count))
            found["ratio"] = total / np.maximum(1, np.bincount(text, minlength=len(words.count)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(words.count)), *map(pa.array, found.values())], ["doc_id", *found]
            )


def quality_rules(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Text statistics, base rules and final verdict for every document.

    ``trusted`` lists the doc_ids of good documents, of which up to 50,000 are
    used.  ``base_failed`` marks fewer than 50 words or more than half the words
    in repeated runs of three.
    ``kept`` needs a passed base and a likelihood ratio of at least -0.1 per
    word or pair.  NULL and empty texts have no words, score 0 and fail; without
    trusted documents every ratio is near 0.  Repeated rows are judged alike.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ratios = likelihood_ratios(texts, trusted)
    columns = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = texts.mapInArrow(lambda batches: _judge(batches, ratios), columns).withColumn("base_failed", failed)
    found = found.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))
    return found.select(*[c for c in found.columns if c != "ratio"], "ratio")

"""Corpus-wide counts of hashed features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.words import joined

BLOCK = 4096


def tally(rows: DataFrame, count: Callable[[pa.RecordBatch, Callable[[str], np.ndarray]], None], slots: int) -> dict[str, np.ndarray]:
    """Total counts of ``slots`` features for each key, over all rows.

    ``count(batch, totals)`` adds a batch to the arrays ``totals(key)``.  Each
    task adds up its own rows first; the tasks' sums are added up in blocks of
    features, so what reaches one task or the driver is bounded by the number of
    keys and features, not by the corpus.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            count(batch, lambda key: found.setdefault(key, np.zeros(slots, np.int64)))
        for key, values in found.items():
            blocks = range(0, slots, BLOCK)
            counts = [values[b : b + BLOCK].tobytes() for b in blocks]
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(blocks)), pa.array(blocks, pa.int32()), pa.array(counts)], ["key", "block", "counts"])

    def summed(block: pa.Table) -> pa.Table:
        total = joined(block["counts"], "i8").reshape(len(block), -1).sum(axis=0)
        return pa.table({"key": block["key"].slice(0, 1), "block": block["block"].slice(0, 1), "counts": pa.array([total.tobytes()])})

    schema = "key string, block int, counts binary"
    out: dict[str, np.ndarray] = {}
    for key, block, counts in rows.mapInArrow(per_task, schema).groupBy("key", "block").applyInArrow(summed, schema).collect():
        out.setdefault(key, np.zeros(slots, np.int64))[block : block + BLOCK] = np.frombuffer(counts, np.int64)
    return out

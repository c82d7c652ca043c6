"""Token counts by a sentencepiece BPE model, for texts of any length.

Encoding needs many times a text's size in memory, so a huge text is encoded in
overlapping chunks whose tokens carry their positions.  Two chunks are spliced
behind a token that both have at the same place.  That is exact: BPE merges
never look past a boundary that holds, so a row of tokens is what a text
encodes to whenever every two neighbours in it are neighbours in some encoding,
and behind a shared token they all are.  Where two chunks share no token, the
overlap is widened, and in the end the chunks are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters encoded at once, and characters that two neighbouring chunks share at first.
CHUNK, OVERLAP = 1 << 17, 256


class Counter:
    """Counts the tokens of texts."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        self.widths = np.array([self._width(i) for i in range(self.model.get_piece_size())])

    def _width(self, token: int) -> int:
        """Characters that a token covers; of a character spelled in bytes, the first byte covers it."""
        piece = self.model.id_to_piece(token)
        if self.model.is_byte(token):
            return int(not 0x80 <= int(piece[1:-1], 16) < 0xC0)
        return len(piece)

    def _ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Where each token of ``text[start:end]`` ends; the blank put before every text begins at ``start - 1``."""
        return start - 1 + np.cumsum(self.widths[self.model.encode(text[start:end])])

    @staticmethod
    def _shared(old: np.ndarray, new: np.ndarray, start: int) -> int | None:
        """End of the first token, at or after ``start``, that both lists of token ends hold."""
        spans = []
        for ends in (old, new):
            starts = np.concatenate([[start - 1], ends[:-1]])
            spans.append(np.stack([starts, ends], 1)[(starts >= start) & (ends > starts)])
        both = np.intersect1d(spans[0][:, 1], spans[1][:, 1])
        first = [s[np.searchsorted(s[:, 1], both), 0] for s in spans]
        same = both[first[0] == first[1]]
        return int(same[0]) if len(same) else None

    def _spliced(self, text: str, chunk: int) -> int | None:
        """Tokens of ``text`` from chunks of ``chunk`` characters, or None if two of them share no token."""
        total, settled, end = 0, -1, chunk
        ends = self._ends(text, 0, end)
        while end < len(text):
            overlap, shared = self.overlap, None
            while shared is None:
                if 2 * overlap > chunk:
                    return None
                start = end - overlap
                new = self._ends(text, start, start + chunk)
                shared = self._shared(ends, new, start)
                overlap = 2 * overlap + 1
            total += np.count_nonzero((ends > settled) & (ends <= shared))
            settled, ends, end = shared, new, start + chunk
        if ends[-1] != len(text):
            raise ValueError("the model changes texts before it encodes them, so tokens have no fixed place")
        return int(total + np.count_nonzero(ends > settled))

    def count(self, texts: list[str]) -> list[int]:
        short = iter(self.model.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk else self._long(t) for t in texts]

    def _long(self, text: str) -> int:
        chunk = self.chunk
        while chunk < len(text):
            found = self._spliced(text, chunk)
            if found is not None:
                return found
            chunk *= 4
        return len(self.model.encode(text))


def _run(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    counter = Counter(model)
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            counts = counter.count(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def token_counts(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    ``model_file`` is a sentencepiece BPE model that leaves texts as they are;
    it is read once on the driver and sent to the tasks (half a megabyte).  No
    begin or end tokens are counted, and strings that look like special tokens
    are ordinary text.  NULL is an empty text without tokens.  Repeated rows are
    counted alike; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    found = texts.mapInArrow(lambda batches: _run(batches, model), "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)

"""Byte-level BPE through sentencepiece.

The rank file's vocabulary is written out as a sentencepiece BPE model: every
byte stands for one printable character, every token is a piece whose score is
its negative rank, and normalisation changes nothing.  Sentencepiece then
merges in the order of the ranks.  Texts are split into pre-tokens first and
each is encoded on its own; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-tokens: contractions, words, numbers and symbol runs with a leading space, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens remembered per task, and the length up to which they are.
REMEMBERED, REMEMBERED_LENGTH = 1 << 18, 32

#: One printable character for each byte.
CHARACTERS = [chr(0x100 + b) for b in range(256)]
_BY_BYTE = dict(enumerate(CHARACTERS))


def parse_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of "<base64 token> <rank>"."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model whose piece k is the token of rank k; one unknown piece follows."""
    ordered = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in ordered] != list(range(len(ordered))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = [_field(1, t.decode("latin-1").translate(_BY_BYTE).encode()) + _field(2, float(-rank)) for rank, t in enumerate(ordered)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    training = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(ordered))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, training) + _field(3, identity)


class Codec:
    """Encodes texts to token ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        import sentencepiece

        self.split = regex.compile(SPLIT).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self.seen: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        parts, seen = self.split(text), self.seen
        new = [p for p in dict.fromkeys(parts) if p not in seen]
        spelled = [p.encode().decode("latin-1").translate(_BY_BYTE) for p in new]
        found = dict(zip(new, self.model.encode(spelled, num_threads=1))) if new else {}
        if len(seen) > REMEMBERED:
            found |= {p: seen[p] for p in parts if p in seen}
            seen.clear()
        seen.update((p, ids) for p, ids in found.items() if len(p) <= REMEMBERED_LENGTH)
        out: list[int] = []
        for p in parts:
            out += seen[p] if p in seen else found[p]
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _run(batches: Iterator[pa.RecordBatch], lines: list[str], with_ids: bool) -> Iterator[pa.RecordBatch]:
    codec = Codec(parse_ranks(lines))
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.slice(start, 512)
            counts, digests, decoded, tokens = [], [], [], []
            for text in part.column("text"):
                ids = codec.encode(text.as_py() or "")
                stored = np.array(ids, "<u4")
                counts.append(len(ids))
                digests.append(hashlib.sha256(stored).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
                tokens.append(stored.astype(np.int32) if with_ids else None)
            columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(digests), "decoded_sha256": pa.array(decoded)}
            if with_ids:
                columns["ids"] = pa.array(tokens, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def encode_documents(documents: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """Token ids of every whole text, with a digest of the ids and of the bytes they decode to.

    ``rank_file`` is the vocabulary's path; it is read once on the driver and
    sent to the tasks (about a megabyte).  Returns doc_id, n_tokens, ids_sha256
    (ids as little-endian 32-bit integers), decoded_sha256 and, on request,
    ``ids``.  NULL is an empty text.  Repeated rows are encoded alike; other
    columns are ignored.
    """
    with open(rank_file) as file:
        lines = file.read().splitlines()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return texts.mapInArrow(lambda batches: _run(batches, lines, with_ids), schema)

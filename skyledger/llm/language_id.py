"""Languages of a document as a mixture, found by expectation-maximisation.

Each language is a distribution over hashed three-byte sequences, learned from
labelled texts.  A document's words are drawn from a mixture of languages:
expectation-maximisation estimates the proportions from the words'
likelihoods.  Starting from all languages, the weakest one is dropped as long
as the penalised likelihood (log-likelihood minus a penalty per language) does
not fall, so short texts are not split among look-alike languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tallies import tally
from skyledger.llm.words import ALPHANUMERIC, LOWER, Words, chunks, running

SLOTS = 1 << 16
STEPS = 8
#: Log-likelihood that one more language must gain, times the logarithm of the number of words.
PENALTY = 1.0
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")


def sequences(words: Words) -> np.ndarray:
    """Slot of the three bytes around each byte; bytes outside words count as spaces."""
    data = np.where(words.inside, words.data, np.uint8(32)).astype(np.uint32)
    padded = np.concatenate([[32], data, [32]]).astype(np.uint32)
    code = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    return (code * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int32)


def _count(batch: pa.RecordBatch, totals) -> None:
    coded = batch.column("lang").dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    for first, data, offsets in chunks(batch.column("text")):
        words = Words(data, offsets, ALPHANUMERIC, LOWER)
        language = np.repeat(codes[first : first + len(words.count)].astype(np.int64), np.diff(offsets))
        both = (language * SLOTS + sequences(words))[words.inside]
        counts = np.bincount(both, minlength=len(names) * SLOTS).reshape(-1, SLOTS)
        for name, row in zip(names, counts):
            totals(name)[:] += row


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """(languages, log-probability of each sequence by language) from (text, lang); NULL lang teaches nothing."""
    counts = tally(labelled.where("lang is not null").select("text", "lang"), _count, SLOTS)
    languages = sorted(counts)
    tables = [np.log((counts[x] + 0.5) / (counts[x].sum() + 0.5 * SLOTS)) for x in languages]
    return languages, np.array(tables or np.zeros((0, SLOTS)), np.float32).reshape(len(languages), SLOTS)


def _estimate(likelihood: np.ndarray, counts: np.ndarray, mix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (language by text) and log-likelihood of texts of ``counts`` words, all above 0, from ``mix`` on."""
    first = running(counts)[:-1]
    for _ in range(STEPS):
        joint = likelihood * np.repeat(mix, counts, axis=1)
        total = joint.sum(axis=0)
        joint /= total
        mix = np.add.reduceat(joint, first, axis=1) / counts
    return mix, np.add.reduceat(np.log(total), first)


def _fewest(likelihood: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Proportions (language by text) over the language set with the best penalised likelihood."""
    languages, texts = len(likelihood), len(counts)
    mix, best = _estimate(likelihood, counts, np.full((languages, texts), 1 / languages))
    penalty = PENALTY * np.log(np.maximum(2, counts))
    # One language alone needs no estimation, and settles most texts.
    top = mix.argmax(axis=0)
    alone = np.add.reduceat(np.log(likelihood[np.repeat(top, counts), np.arange(counts.sum())]), running(counts)[:-1])
    single = alone + (languages - 1) * penalty >= best
    mix[:, single] = np.arange(languages)[:, None] == top[single]
    rest = np.flatnonzero(~single)
    if len(rest):
        likelihood, counts, penalty = likelihood[:, np.repeat(~single, counts)], counts[rest], penalty[rest]
        now, best = mix[:, rest], best[rest]
        for _ in range(languages - 2):
            fewer = now.copy()
            fewer[np.where(now > 0, now, 2).argmin(axis=0), np.arange(len(rest))] = 0
            fewer, reached = _estimate(likelihood, counts, fewer / fewer.sum(axis=0))
            drop = reached + penalty >= best
            now[:, drop], best[drop] = fewer[:, drop], reached[drop]
        mix[:, rest] = now
    return mix


def mixtures(words: Words, table: np.ndarray) -> np.ndarray:
    """Language proportions of each text, one row each; other languages and texts without words have none."""
    slots = sequences(words)
    sums = (running(row[slots].astype(np.float64)) for row in table)
    scores = np.stack([s[words.end] - s[words.start] for s in sums])
    likelihood = np.exp(np.maximum(scores - scores.max(axis=0, initial=-np.inf), -60))
    mix = np.zeros((len(words.count), len(table)))
    filled = words.count > 0
    if filled.any():
        mix[filled] = _fewest(likelihood, words.count[filled]).T
    return mix


def _predict(batches: Iterator[pa.RecordBatch], languages: list[str], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = np.array([*languages, UNKNOWN], object)
    for batch in batches:
        for first, data, offsets in chunks(batch.column("text")):
            words = Words(data, offsets, ALPHANUMERIC, LOWER)
            rows = len(words.count)
            lettered = np.array([bool(_LETTER.search(data[a:b].tobytes().decode())) for a, b in zip(offsets[:-1], offsets[1:])], bool)
            best, score, mix = np.full(rows, len(languages)), np.zeros(rows), np.zeros((rows, len(languages)))
            if languages:
                mix = np.where(lettered[:, None], mixtures(words, table), 0)
                best, score = np.where(lettered, mix.argmax(axis=1), best), np.minimum(1, mix.max(axis=1))
            kept = [[names[k] for k in np.argsort(-m, kind="stable") if m[k] > 0] for m in mix]
            columns = [pa.array(names[best], pa.string()), pa.array(score), pa.array(kept, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, rows), *columns], ["row", "lang_pred", "score", "languages"])


def predict_languages(documents: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """Main language of each document, its share of the words, and all its languages, strongest first.

    ``labelled`` (text, lang) teaches the languages.  Returns the columns
    ``keep`` as the struct ``row``, lang_pred, score (0 to 1) and languages.  A
    text that is NULL, has no letter, or meets no learned language is ``und``
    with score 0.
    """
    languages, table = learn_languages(labelled)
    texts = documents.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"))
    row = texts.schema["row"].dataType.simpleString()
    schema = f"row {row}, lang_pred string, score double, languages array<string>"
    return texts.mapInArrow(lambda batches: _predict(batches, languages, table), schema)


def held_out() -> Column:
    """Whether a document is left out of all learning: a fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def in_known_language(documents: DataFrame) -> DataFrame:
    """``documents`` without those in no recognisable language; ``lang`` holds the recognised one."""
    found = predict_languages(documents, documents.where(~held_out()), documents.columns).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.col("lang_pred").alias("lang") if c == "lang" else F.col(f"row.`{c}`") for c in documents.columns])

"""A quality classifier that learns from good and unlabelled documents only.

Trusted good documents are the positives; the rest of the corpus is an
unlabelled mix of good and bad.  With the share of good documents known, the
risk on the bad ones follows from the other two, and is kept from turning
negative (non-negative positive-unlabelled learning; Kiryo et al., 2017).
The model is a logistic function of text statistics and byte frequencies.  A
first fit on bounded samples gives its starting point.  From there it is fitted
to the unlabelled text of the whole corpus, so that rare kinds of bad text count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.language_id import held_out
from skyledger.llm.quality_rules import text_statistics
from skyledger.llm.scratch import Scratch
from skyledger.llm.tallies import tally
from skyledger.llm.words import SPACED, Words, chunks, joined

#: Good documents that the model is fitted on, and unlabelled ones that its first fit sees.
SAMPLE, START = 8000, 8000
#: Steps of the fit over the whole corpus, each one pass over the stored features.
FULL_STEPS = 5
#: Sums over the corpus are whole numbers of this size, and so the same in any order.
UNIT = 2.0**-20
PREDICT_FROM = 0.3
STEPS = 1500
STEP_SIZE = 0.03
WEIGHT_DECAY = 1e-4


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: frequencies of the ASCII bytes and shares of repeated lines, words and symbols."""
    words = Words(data, offsets, SPACED)
    texts = len(words.count)
    found = text_statistics(words, data, offsets)
    text = np.repeat(np.arange(texts), np.diff(offsets))
    size = np.maximum(1, np.diff(offsets))[:, None]
    each = np.bincount(text * 129 + np.minimum(data, 128), minlength=texts * 129).reshape(texts, 129) / size
    n = np.maximum(1, found["n_words"])
    shares = [found["n_dup_lines"] / n, found["n_repeat_words"] / n, found["n_symbols"] / n, found["word_chars"] / n / 10, np.log1p(found["n_words"]) / 10]
    return np.concatenate([np.sqrt(each), np.stack(shares, axis=1), np.ones((texts, 1))], axis=1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in chunks(batch.column("text")):
            values = features(data, offsets).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in values], pa.binary())], ["x"])


def fit(good: np.ndarray, mixed: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk for positives ``good`` and unlabelled ``mixed``."""
    weights = np.zeros(good.shape[1])
    speed, spread = np.zeros_like(weights), np.zeros_like(weights)
    squash = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    loss = lambda margin: np.logaddexp(0, -margin).mean()
    for step in range(1, STEPS + 1):
        g, m = good @ weights, mixed @ weights
        as_bad = (squash(m) @ mixed) / len(m) - prior * (squash(g) @ good) / len(g)
        as_good = -prior * (squash(-g) @ good) / len(g)
        slope = as_good + as_bad if loss(-m) - prior * loss(-g) >= 0 else -as_bad
        slope = slope + WEIGHT_DECAY * weights
        speed, spread = 0.9 * speed + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights = weights - STEP_SIZE * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def corpus_sums(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean over all ``rows`` (x, their features) of the loss as bad ones, its gradient and its curvature."""
    size = len(weights)

    def count(batch: pa.RecordBatch, totals) -> None:
        x = joined(pa.chunked_array([batch.column("x")]), "f4").reshape(-1, size).astype(np.float64)
        score = np.clip(x @ weights, -30, 30)
        good = 1 / (1 + np.exp(-score))
        sums = [[len(x), np.logaddexp(0, score).sum()], good @ x, ((good * (1 - good))[:, None] * x).T @ x]
        totals("sums")[:] += np.rint(np.concatenate([np.ravel(s) for s in sums]) / UNIT).astype(np.int64)

    sums = tally(rows, count, 2 + size + size * size)["sums"] * UNIT
    return sums[1] / sums[0], sums[2 : 2 + size] / sums[0], sums[2 + size :].reshape(size, size) / sums[0]


def fit_to_corpus(rows: DataFrame, good: np.ndarray, prior: float, weights: np.ndarray) -> np.ndarray:
    """Newton steps from ``weights`` towards the lowest risk over all unlabelled ``rows``.

    With the logistic loss the risk is convex.  A step is halved if it does not
    lower the risk, or turns the part of the bad documents negative.
    """
    best, lowest, step = weights, np.inf, np.zeros_like(weights)
    for _ in range(FULL_STEPS):
        loss, slope, curve = corpus_sums(rows, weights)
        scores = good @ weights
        negative = loss < prior * np.logaddexp(0, scores).mean()
        risk = loss - prior * scores.mean() + WEIGHT_DECAY / 2 * weights @ weights
        if lowest == np.inf or (risk < lowest and not negative):
            best, lowest = weights, risk
            slope = slope - prior * good.mean(axis=0) + WEIGHT_DECAY * weights
            step = np.linalg.solve(curve + WEIGHT_DECAY * np.eye(len(weights)), slope)
        else:
            step = step / 2
        weights = best - step
    return best


def learn_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the model from the texts of ``documents`` and the good ones in ``labels`` (doc_id, quality).

    Held-out documents are never used.  The share of good documents is that
    among the labels.  Of the good documents up to ``SAMPLE`` are used, chosen by
    a hash of their ids; the unlabelled side is every document that is not held out.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull())
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    texts = documents.select("doc_id", "text").where(~held_out())
    draw = lambda df, size: df.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(size)

    def sample(ids: DataFrame) -> np.ndarray:
        chosen = texts.join(F.broadcast(ids), "doc_id").select("text").mapInArrow(_rows, "x binary").toPandas()["x"]
        return np.array([np.frombuffer(x, np.float32) for x in chosen], np.float64)

    good, mixed = sample(draw(known.where("quality = 1"), SAMPLE)), sample(draw(texts, START))
    if not len(good) or not len(mixed):
        return np.zeros(features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1])
    prior = min(max(prior, 0.01), 0.99)
    rows = Scratch(documents.sparkSession, "quality").store(texts.select("text").mapInArrow(_rows, "x binary"), "features")
    return fit_to_corpus(rows, good, prior, fit(good, mixed, prior))


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in chunks(batch.column("text")):
            scores = 1 / (1 + np.exp(-np.clip(features(data, offsets) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(scores)), pa.array(scores)], ["doc_id", "score"])


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``.

    ``score`` (0 to 1) is higher for texts more likely good; ``predicted`` is 1
    from 0.3 on.  NULL and empty texts are scored alike.  Without good labelled
    documents every score is 0.5.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weights = learn_quality(texts, labels)
    scored = texts.mapInArrow(lambda batches: _score(batches, weights), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))

"""The draw equals one made by sorting all scores in plain Python."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from skyledger.llm import resampling
from skyledger.llm.scratch import Scratch

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(text, longest):
    w = words(text)
    return [crc32(" ".join(w[i : i + n]).encode()) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def drawn_by_sorting(docs, target, percent, least, longest, buckets):
    s, t = (Counter(h % buckets for text in texts for h in runs(text, longest)) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in docs:
        found = [h % buckets for h in runs(text, longest)]
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r, d in zip(rows, docs) if len(words(d[1])) >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_same_draw_as_sorting(spark):
    docs = [(i, " ".join(f"W{i * k % 37}é x-{k % 5}" for k in range(i % 40))) for i in range(400)] + [(900, None), (901, ""), (902, "?!")]
    target = ["w1é w2é x 3", None, "w4é " * 30]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, longest in ((10, 1), (55, 3), (100, 1), (0, 1)):
        found = resampling.resample(frame, goal, percent, longest=longest, buckets=500)
        assert sorted(map(tuple, found.collect())) == drawn_by_sorting(docs, target, percent, 20, longest, 500)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = ("Alpha beta,gamma  delta " * 50).encode()
    whole = [h % 97 for h in runs(text.decode(), 3)]
    monkeypatch.setattr(resampling, "PIECE_BYTES", 40)
    pieces = list(resampling.features(text, 3, 97))
    assert len(pieces) > 9 and sum(n for n, _ in pieces) == 200
    assert Counter(int(b) for _, found in pieces for b in found) == Counter(whole)


def test_rows_without_id_and_repeats_are_drawn_exactly(spark):
    text = "same words here " * 10
    rows = [(None, text)] * 7 + [(1, text)] * 9 + [(2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(docs, docs.limit(0), percent=50).collect()
    assert len(found) == 17 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 9))
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_first_rows_are_found_by_counting(spark):
    rows = [(i * 7919 % 1000 // 3, -(i % 4), i) for i in range(1000)]
    table = Scratch(spark, "test").store(spark.createDataFrame(rows, "a long, b long, c long"), "rows")
    for wanted in (0, 1, 2, 499, 998, 1000, 2000):
        found = table.where(resampling.among_first(table, ["a", "b", "c"], wanted)).collect()
        assert sorted(map(tuple, found)) == sorted(rows)[:wanted]

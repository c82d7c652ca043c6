"""Passages repeated across documents against a plain search of all windows."""

import hashlib
import random
import re

import numpy as np

from skyledger.llm.repeats import maximal_repeats, repeated_spans, without_repeats

SCHEMA = "doc_id long, text string, spans string, version int"


def expected(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    out = {}
    for i, ws in words.items():
        gone = set()
        for k in range(len(ws) - 49):
            if first[tuple(ws[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(ws) if k not in gone)
        out[i] = (len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


def test_matches_a_search_of_all_windows(spark):
    r = random.Random(3)
    write = lambda n: " ".join(r.choice(["an", "É", "on.", "re", "x,"]) + str(r.randrange(50)) for _ in range(n))
    shared = [write(50), write(51), write(130), write(49)]
    texts = [None, "", " \n\t ", "one", shared[0], " " + shared[0].replace(" ", "\n") + " "]
    texts += [write(r.randint(0, 80)) + " " + r.choice(shared) + r.choice([" ", "\n", "  "]) + write(r.randint(0, 80)) for _ in range(40)]
    texts += [shared[2] + " " + shared[1] + " " + shared[2]]
    r.shuffle(texts)
    rows = list(enumerate(texts, -3))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    found = {x.doc_id: (x.n_words, x.n_removed, x.kept_sha256, x.kept_text) for x in without_repeats(df).collect()}
    assert found == expected(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, text, "", 1), (1, text, "", 1), (1, "other", "", 1), (None, text, "", 1), (2, text, "", 1)], SCHEMA)
    assert sorted((str(x.doc_id), x.n_removed) for x in without_repeats(df).collect()) == [("1", 0)] * 3 + [("2", 60), ("None", 0)]
    assert without_repeats(df.limit(0)).collect() == []


def test_common_prefixes_are_made_longer(spark, monkeypatch):
    """A passage that most texts have, with other words around it, and whole copies."""
    r = random.Random(5)
    write = lambda n: " ".join(f"w{r.randrange(300)}" for _ in range(n))
    passage = write(90)
    rows = [(i, " ".join([write(r.randint(0, 60)), passage, write(r.randint(0, 60))])) for i in range(40)]
    rows += [(i + 100, text) for i, text in rows[:5]]
    df = spark.createDataFrame([(i, t, "", 1) for i, t in rows], SCHEMA).repartition(4)

    def removed(common):
        spans = {x.key.split(":")[0]: x.spans for x in repeated_spans(df, common).collect()}
        return {int(i): len({w for a, b in zip(s[::2], s[1::2]) for w in range(a, b)}) for i, s in spans.items()}

    plain = {i: x[1] for i, x in expected(rows).items() if x[1]}
    assert removed(3) == plain == removed(1000)


def test_maximal_repeats_around_an_anchor():
    """Of 70 words, a later document has 60, from five before the anchor on."""
    first = np.arange(1, 71, dtype=np.uint32)
    second = np.concatenate([np.arange(900, 905), first[5:65], np.arange(800, 805)]).astype(np.uint32)
    left, right = maximal_repeats(np.concatenate([first, second]), np.array([70, 70]), np.array([10, 10]), np.array([1, 2]))
    assert (left.tolist(), right.tolist()) == ([0, 5], [0, 50])

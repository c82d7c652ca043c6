"""Secrets and text statistics of random texts against plain Python versions."""

import hashlib
import random
import re

from skyledger.llm import quality_rules, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"o{i % 7}/r") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def mixed(pieces, count, longest, seed):
    r = random.Random(seed)
    return [None, "", " \n"] + ["".join(r.choice(pieces) for _ in range(r.randint(1, longest))) for _ in range(count)]


def secrets(text):
    kinds = {
        "assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    }
    found = [
        (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
        for place, (kind, (pattern, fits)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "")
        if fits(m)
    ]
    counts = [sum(place == k for _, place, _ in found) for k in range(3)]
    return *counts, hashlib.sha256(",".join(x for *_, x in sorted(found)).encode()).hexdigest()


def test_secrets(spark):
    # Parts of credentials made up for the test, with letters that only look like those of the key words.
    pieces = ["password", "PassWD", "secret", "ſecret", "toKen", "token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "\t", "\n", "é", "🙂"]
    pieces += ["AKIA", "AKIAEXAMPLE", "EXAMPLE0", "abcdef01", "0123456789abcdef", "a+/_.=-", "xyzxyzxyz"]
    texts = mixed(pieces, 3000, 30, 1) + ["🙂é " * 400_000 + "token: abcdefghijklmnop"]
    columns = ["n_assign", "n_access", "n_hex", "base_sha256"]
    found = {x.doc_id: tuple(x[c] for c in columns) for x in secret_scan.secret_report(frame(spark, texts)).collect()}
    expected = {i: secrets(t) for i, t in enumerate(texts)}
    assert min(sum(x[k] for x in expected.values()) for k in range(3)) > 100
    assert found == expected


def statistics(text):
    text = text or ""
    cut = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words, lines = cut(text), text.split("\n")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = {w for w in set(windows) if windows.count(w) > 1}
    repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
    again = sum(bool(cut(line)) and line in lines[:k] for k, line in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed


def test_text_statistics(spark):
    pieces = ["a", "b", "é", "🙂", "word", "#", "*$", "<>", " ", " ", " ", "  ", "\n", "\n", "\t", "\r", "\x0b", " ", "\x1c", " ", "same line\n"]
    texts = mixed(pieces, 600, 300, 2) + [" ".join(f"w{i}" for i in range(300_000)) + "\nsame # line\nsame # line"]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    docs = frame(spark, texts)
    rows = quality_rules.quality_rules(docs, docs.where("doc_id % 3 = 0").select("doc_id")).collect()
    expected = {i: statistics(t) for i, t in enumerate(texts[:-1])}
    expected[len(texts) - 1] = (300_006, sum(len(f"w{i}") for i in range(300_000)) + 18, 2, 1, 6, False)
    assert {x.doc_id: tuple(x[c] for c in columns) for x in rows} == expected
    assert {x[-1] for x in expected.values()} == {True, False}
    assert not any(x.kept for x in rows if x.base_failed)

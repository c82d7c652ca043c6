"""Token counts equal those of the tokenizer run on whole texts, however the texts are cut."""

import os
import random

import pytest

from skyledger.llm import token_counts
from skyledger.llm.runs import piece_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(piece_file(), "rb") as file:
        return file.read()


def odd_texts() -> list[str]:
    # Made up for the test: runs without blanks, unknown characters and literal blank marks.
    rng = random.Random(5)
    letters = "abcde  ▁ée日本🙂\n\t<s>"
    return [
        "".join(rng.choice(letters) for _ in range(5000)),
        "".join(rng.choice("antheriot") for _ in range(5000)),
        "a" * 3001,
        " " * 2999,
        "🙂" * 1500,
        "the of and " * 400,
        "▁" * 700 + "x" * 700,
    ]


@pytest.mark.parametrize("chunk, overlap", [(64, 4), (200, 9), (1000, 64)])
def test_spliced_chunks_count_like_whole_texts(model, chunk, overlap):
    counter = token_counts.Counter(model, chunk, overlap)
    texts = odd_texts()
    assert counter.count(texts) == [len(counter.model.encode(t)) for t in texts]


def test_counts_of_a_table(spark, model):
    long = "Ein sehr langer Text, ohne Ende 日本語. " * 30_000
    texts = [None, "", " ", "<s>héllo</s>", long, "x"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, "x", "clash"), (None, "x", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, token_counts.token_counts(docs, piece_file()).collect()), key=str)
    encode = token_counts.Counter(model).model.encode
    sizes = [(i, len((t or "").encode()), len(encode(t or ""))) for i, t, _ in rows]
    assert found == sorted([(*s, s[2] > 4096) for s in sizes], key=str)
    assert token_counts.token_counts(docs.limit(0), piece_file()).count() == 0

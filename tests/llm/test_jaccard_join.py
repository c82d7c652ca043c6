"""Near-duplicate groups against a comparison of every pair."""

import random
import re

import pytest

from skyledger.llm.jaccard_join import keep_one_per_group, near_duplicates

SCHEMA = "doc_id long, text string, component string, codes int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def groups(rows):
    """doc_id -> (number of shingles, smallest doc_id reachable over similar pairs)."""
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((label[a], label[b]))
                label = {k: x if v == y else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def varied_texts(seed):
    """Made-up texts: near and exact copies at every distance, a passage many share, short ones."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    write = lambda n: [r.choice(vocabulary) for _ in range(n)]
    passage, texts = write(60), ["", None, "One", "one", "a b c d", "A b  c\td", "a b c d e", " \n ", "ÄB b c d e é"]
    for _ in range(12):
        base = write(r.choice([7, 9, 20, 60, 200]))
        for _ in range(r.randint(1, 7)):
            copy = list(base)
            for _ in range(r.randint(0, 1 + len(base) // 40)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(write(r.randint(0, 30)) + passage + write(r.randint(0, 30))) for _ in range(25)]
    r.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_a_comparison_of_all_pairs(spark, seed):
    rows = varied_texts(seed)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
    assert found == groups(rows)


def test_links_chain_over_a_large_group(spark):
    """Each text differs from the next by one word; the ends have little in common."""
    words = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(0, 60, 2):
        words = words[:i] + [f"new{i}"] + words[i + 1 :]
        texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r.component_id for r in near_duplicates(df).collect()} == {0}


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(5, text, "a", 1), (5, text, "a", 1), (None, text, "b", 2), (7, text, "c", 3), (8, None, None, 1)], SCHEMA)
    found = sorted(near_duplicates(df).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in found] == [(5, 5), (5, 5), (7, 5), (8, 8), (None, 5)]
    kept = keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id) == [(5, text), (8, None)]


def test_only_the_copy_goes_where_an_id_names_two_texts(spark):
    copy, other = "one two three four five six seven", "a text that is like no other text here"
    df = spark.createDataFrame([(5, copy, "a", 1), (7, copy, "b", 2), (7, other, "c", 3)], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in keep_one_per_group(df).collect()) == [(5, copy), (7, other)]


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).collect() == [] == keep_one_per_group(empty).collect()

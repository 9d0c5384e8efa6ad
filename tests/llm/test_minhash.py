import random
from itertools import combinations

import numpy as np
import pytest
from corpus import ODD_TEXTS, by_id, documents, empty
from coursepulse.llm.minhash import _remaining, group_similar, similar_links, sketch


def word_sets(texts, n=4):
    found = []
    for text in texts:
        words = (text or "").encode().lower().split()
        found.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return found


def components(sets, percent=80):
    """Smallest index each set reaches over all similar pairs."""
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def edited_texts(made, n_bases=12, copies=14):
    """Made-up texts with copies that differ in more and more words."""
    texts = []
    for _ in range(n_bases):
        words = [f"w{made.randrange(5000)}" for _ in range(made.randrange(30, 300))]
        for changes in range(copies):
            copy = list(words)
            for _ in range(changes * len(words) // 150):
                copy[made.randrange(len(copy))] = f"x{made.randrange(10**6)}"
            texts.append(" ".join(copy))
    made.shuffle(texts)
    return texts


@pytest.mark.parametrize("task_shingles", [8_000_000, 1500])
def test_groups_match_comparison_of_all_pairs(spark, task_shingles):
    texts = ODD_TEXTS + edited_texts(random.Random(3))
    texts += texts[-30:] + [texts[-1].upper(), texts[-2] + " ", "a b c", "A  b\tc", "a b"]
    rows = by_id(group_similar(documents(spark, texts), task_shingles=task_shingles))
    sets = word_sets(texts)
    expected = components(sets)
    assert {i: row["n_shingles"] for i, row in rows.items()} == {i: len(found) for i, found in enumerate(sets)}
    assert {i: row["component_id"] for i, row in rows.items()} == dict(enumerate(expected))
    assert all(row["kept"] == (i == expected[i]) for i, row in rows.items())


def test_rows_without_id_and_empty_tables(spark):
    text = "one two three four five six"
    rows = spark.createDataFrame([(None, text), (7, text), (7, text), (None, "alone in its group here"), (3, None)], "doc_id bigint, text string")
    found = sorted(map(tuple, group_similar(rows).collect()), key=str)
    assert found == sorted(
        [(None, 3, 7, False), (7, 3, 7, True), (7, 3, 7, True), (None, 2, None, True), (3, 0, 3, True)], key=str
    )
    assert group_similar(empty(spark)).count() == 0


def test_links_in_a_task_connect_what_all_pairs_connect():
    made = np.random.default_rng(4)
    sets = []
    for size in (1, 2, 5, 40, 200):
        base = made.integers(0, 10**9, size)
        for _ in range(30):
            copy = np.where(made.random(size) < made.random() * 0.25, made.integers(0, 10**9, size), base)
            sets.append(np.unique(copy).astype(np.uint64))
    label = list(range(len(sets)))
    for a, b in similar_links(sets):
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    assert label == components([set(found.tolist()) for found in sets])


def test_sketches_fill_and_estimate_similarity():
    made = np.random.default_rng(5)
    for size, shared in ((1, 1), (10, 8), (500, 400), (20_000, 10_000)):
        both = made.integers(0, 2**63, 2 * size - shared).astype(np.uint64)
        a, b = sketch(both[:size], 4096), sketch(both[size - shared :], 4096)
        assert (a != np.iinfo(np.uint64).max).all()
        assert abs((a == b).mean() - shared / len(both)) < 0.05


def test_members_of_a_dealt_bucket_that_are_not_linked_meet(spark):
    in_parts = spark.createDataFrame([(1, node, 100) for node in range(40)], "bucket bigint, node bigint, n_shingles bigint")
    links = spark.createDataFrame([(node, node + 1) for node in range(25)], "u bigint, v bigint")
    portions = {}
    for portion, node in _remaining(in_parts, links, task_shingles=1000).collect():
        portions.setdefault(portion, set()).add(node)
    met = {pair for members in portions.values() for pair in combinations(sorted(members), 2)}
    assert {(a, b) for a, b in combinations(range(40), 2) if b > 25} <= met
    assert len(portions) > 1 and max(map(len, portions.values())) < 40

"""Near-duplicate groups against a brute-force comparison of all pairs. All
texts are made up for the tests."""

import random
import re

import pytest

from trailmix.llm import jaccard_join
from trailmix.llm.jaccard_join import near_duplicates


def brute(rows, size=5):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def texts(seed):
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(1, 4)))
    shared = [word() for _ in range(30)]
    rows = [None, "", "  \n ", "one", "One", "one two", "ONE\ttwo", "É x y z w v", "é x y z w v"]
    for _ in range(40):
        base = [word() for _ in range(r.choice([3, 6, 9, 20, 60, 150]))]
        if r.random() < 0.4:
            base += shared
        rows.append(" ".join(base))
        for _ in range(r.choice([0, 1, 6])):
            copy = list(base)
            for _ in range(r.choice([0, 1, 1, 2, 4])):
                copy[r.randrange(len(copy))] = word()
            rows.append("  ".join(copy))
    rows += [" ".join(map(str, range(k, 12 + k))) for k in range(12)]  # a chain
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    rows = texts(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
    assert got == brute(rows)


def test_texts_around_a_common_passage(spark, monkeypatch):
    """Texts of 16 to 24 shingles that share 16: only the shortest link, and few others are compared."""
    compared = []
    possible = jaccard_join.possible
    monkeypatch.setattr(jaccard_join, "possible", lambda pairs, *rest: compared.append(pairs.count()) or possible(pairs, *rest))
    passage = " ".join(f"p{k}" for k in range(20))
    many = {}
    for n in (150, 300):
        rows = [(k, f"{passage} " + " ".join(f"{k}w{j}" for j in range(4 + k % 5 if k > 8 else k))) for k in range(n)]
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == brute(rows)
        many[n] = sum(compared)
        compared.clear()
    assert many[300] <= 2 * many[150] + 20 and many[300] <= 600


def test_near_copies_of_each_other(spark):
    """A large group in which many pairs are too far apart to link."""
    r = random.Random(7)
    base = [f"b{k}" for k in range(60)]
    rows = []
    for k in range(400):
        copy = list(base)
        for at in r.sample(range(60), r.choice([0, 1, 2, 2, 3])):
            copy[at] = f"{k}x{at}"
        rows.append((k, " ".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "a b c d e f g h"
    df = spark.createDataFrame([(2, text, 1), (2, text, 1), (1, text, 2), (None, text, 3), (None, None, 4)], "doc_id long, text string, n int")
    got = sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert got == [(1, 4, 1), (2, 4, 1), (2, 4, 1), (None, 0, None), (None, 4, None)]
    assert near_duplicates(df.limit(0)).collect() == []

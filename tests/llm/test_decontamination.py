"""Benchmark passages planted with a known number of word edits are found, and
nothing else is. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from trailmix.llm.decontamination import ItemIndex, contaminated, edits_within

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string"


def test_planted_passages_are_found_and_clean_texts_are_not(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randint(1, 5)))
    items = [(i, [word() for _ in range(r.randint(12, 60))]) for i in range(60)]
    docs, want = [], set()
    for d in range(400):
        text = [word() for _ in range(r.randint(0, 200))]
        if d % 2:
            i, passage = r.choice(items)
            copy = list(passage)
            edits = r.choice([0, 0, 1, int(0.1 * len(copy)), int(0.3 * len(copy)) + 2])
            for k in r.sample(range(len(copy)), edits):
                copy[k] = "zz" + word()
            at = r.choice([0, len(text), r.randint(0, len(text))])
            text[at:at] = copy
            if edits <= int(0.1 * len(passage)) or edits == 1:
                want.add((d, i, edits))
        docs.append((d, ("%s, " if d % 3 else "%s ").join([""] + text).replace("%s", "") if not d % 2 else " ".join(text).upper(), None))
    got = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, ". ".join(w)) for i, w in items], ITEMS)).collect()
    pairs = {(x.doc_id, x.item_id, x.edits) for x in got}
    assert len(got) == len(pairs)
    missed = want - pairs
    assert len(missed) <= 0.02 * len(want) and not any(e == 0 for _, _, e in missed)
    assert all(d % 2 for d, _, _ in pairs)
    text = dict((d, t) for d, t, _ in docs)
    for x in got:
        if x.edits == 0:
            words = dict(items)[x.item_id]
            assert text[x.doc_id][x.start :].startswith(" ".join(words).upper())


def test_every_passage_with_all_permitted_edits_is_found(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(6))
    items = [(n, [word() for _ in range(n)]) for n in range(5, 45)]
    docs = []
    for i, passage in items * 10:
        copy = list(passage)
        for k in sorted(r.sample(range(i), i // 5), reverse=True):
            copy[k : k + 1] = r.choice([[], [word()], [copy[k], word()]])
        text = [word() for _ in range(r.randint(0, 30))] + copy + [word() for _ in range(r.randint(0, 30))]
        docs.append((len(docs), " ".join(text), str(i)))
    got = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, " ".join(w)) for i, w in items], ITEMS)).collect()
    assert sorted((x.doc_id, x.item_id) for x in got) == [(d, int(i)) for d, _, i in docs]
    assert all(x.edits <= x.item_words // 5 for x in got)


def test_missing_short_and_repeated_rows(spark):
    passage = "one two three four five six seven"
    docs = spark.createDataFrame([(None, passage, "x"), (1, None, "x"), (2, "", "x"), (3, passage, "x"), (3, passage, "x")], DOCS)
    items = spark.createDataFrame([(7, passage), (8, None), (9, ""), (10, "one two")], ITEMS)
    got = sorted(((x.doc_id, x.item_id) for x in contaminated(docs, items).collect()), key=str)
    assert got == [(3, 7), (3, 7), (None, 7)]
    assert contaminated(docs.limit(0), items).collect() == [] and contaminated(docs, items.limit(0)).collect() == []


@pytest.mark.parametrize("size", [5, 9, 10, 14, 15, 24, 25, 34, 60])
def test_walks_meet_nearly_always_at_every_length(size):
    """Random items, each with all permitted edits at random places of the middle of a text."""
    r = np.random.default_rng(size)
    words = lambda n: r.integers(1, 1 << 63, n, dtype=np.uint64)
    found = 0
    for _ in range(500):
        item = words(size)
        copy = list(item)
        for k in sorted(r.choice(size, size // 5, replace=False), reverse=True):
            copy[k : k + 1] = [[], words(1), [copy[k], *words(1)]][r.integers(3)]
        found += len(ItemIndex([1], [item], 0.2).candidates(np.concatenate([words(9), np.array(copy, np.uint64), words(9)]))) > 0
    assert found >= 495


def test_search_equals_comparing_every_window(spark):
    """Few different words, so that chance likenesses abound."""
    r = random.Random(8)
    text = lambda n: [r.choice("abcdefghijklmnopqrst") * 3 for _ in range(n)]
    items = [text(n) for n in (5, 8, 10, 12, 16, 26)]
    docs = [text(r.randint(0, 40)) + r.choice(items)[r.randint(0, 1) :] + text(r.randint(0, 40)) for _ in range(150)]
    hashed = lambda words: np.array([sum(map(ord, w)) for w in words])
    want = {(d, i): e for d, doc in enumerate(docs) for i, item in enumerate(items) if (e := edits_within(hashed(item), hashed(doc))[0]) <= len(item) // 5}
    got = contaminated(spark.createDataFrame([(d, " ".join(t), None) for d, t in enumerate(docs)], DOCS), spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], ITEMS)).collect()
    found = {(x.doc_id, x.item_id): x.edits for x in got}
    assert set(found) <= set(want) and len(found) >= 0.99 * len(want)
    assert all(want[k] == e for k, e in found.items())

"""Benchmark passages in documents, found by edit distance over words.

A document is contaminated by an item when some stretch of it can be turned
into the item by word insertions, deletions and replacements numbering at most
a fifth of the item's words. Case and punctuation do not count.

Candidates come from locality-sensitive hashing. A random walk reads the words from a
starting point on: at each step, a random bit of the current word says whether it moves
to the next one. Texts that differ by few edits fall back into step, so edit distance
becomes the number of steps at which their walks differ. A hash keeps the words seen at
a few random steps. Every word of an item and of a document is a starting point for
``WALKS`` walks; where an item and a document share a hash, the words around are
checked by exact edit distance.

An item of n words with k edits has a stretch of at least (n - k) / (k + 1) words
unchanged, which is two to four; ``samples`` says how many words a hash may hold to fit
in there. So many starts and walks make a miss unlikely: the tests measure that at least
99 of 100 copies with all permitted edits are found at every length, and copies
without edits share every hash.

Null and empty texts contain nothing. Items of fewer than ``MIN_WORDS`` words
cannot be told from chance and match nothing. Repeated rows give repeated
results; rows without an id are reported with a null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.llm.tables import table
from trailmix.llm.words import PUNCTUATION, mix, word_slices

MIN_WORDS = 5
#: Walks from each starting point.
WALKS = 5
#: Items are searched for in blocks of about this many words, one scan of the documents each.
BLOCK_WORDS = 1 << 21


_rng = np.random.default_rng(9)
_SEEDS = _rng.integers(1, 1 << 63, WALKS, dtype=np.uint64)
#: The steps at which each walk looks, besides its start.
_LOOKS = np.cumsum(_rng.integers(1, 4, (WALKS, 3)), axis=1).tolist()


def samples(size: int) -> int:
    """How many words a hash holds for items of ``size`` words."""
    return 2 if size < 10 else 3 if size < 25 else 4


def walk_hashes(words: np.ndarray, most: int = 4) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(walk, samples, hashes, spread)`` for 2 to ``most`` samples: a hash for each
    starting word, and at how many different places it looked. Walks that reach the
    last word stay there."""
    start = np.arange(len(words))
    for walk, (seed, looks) in enumerate(zip(_SEEDS, _LOOKS, strict=True)):
        moves = mix(words ^ seed)
        moves[-1:] = 0
        at, out, spread, step = start, words, np.ones(len(words), np.int8), 0
        for n, look in enumerate(looks[: most - 1], 2):
            before = at
            for step in range(step, look):
                at = at + ((moves[at] >> np.uint64(step)) & np.uint64(1)).view(np.int64)
            step = look
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[at]
            spread = spread + (at != before)
            yield walk, n, out ^ (out >> np.uint64(32)), spread


def edits_within(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Least word edits that turn some stretch of ``window`` into ``item``, and
    the end of the first such stretch."""
    steps = np.arange(len(item) + 1)
    column = steps
    best, end = len(item), 0
    for k, word in enumerate(window, 1):
        new = np.minimum(column + 1, np.append(0, column[:-1] + (item != word)))
        new[0] = 0
        column = np.minimum.accumulate(new - steps) + steps
        if column[-1] < best:
            best, end = int(column[-1]), k
    return best, end


class ItemIndex:
    """Walk hashes of a block of items, by walk and number of samples."""

    def __init__(self, ids: list, words: list[np.ndarray], most_edits: float):
        self.ids, self.words = ids, words
        self.room = [int(most_edits * len(own)) for own in words]
        parts: dict[tuple[int, int], list[tuple[np.ndarray, ...]]] = {}
        for item, own in enumerate(words):
            for walk, n, hashes, spread in walk_hashes(own, samples(len(own))):
                if n == samples(len(own)):
                    # Walks that stood still saw too few words to tell an item from chance.
                    far = np.flatnonzero(spread >= min(n, 3))
                    parts.setdefault((walk, n), []).append((hashes[far], np.full(len(far), item), far))
        self.tables = {}
        for name, found in parts.items():
            keys, items, places = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(keys, kind="stable")
            bits = np.zeros(1 << 22, bool)
            bits[keys & np.uint64((1 << 22) - 1)] = True
            self.tables[name] = keys[order], items[order], places[order], bits
        self.most = max((n for _, n in self.tables), default=2)

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Distinct ``(item, start, at)``: the item may begin near ``start``, as a walk from ``at`` meets one of its own."""
        found = [np.zeros((0, 3), np.int64)]
        for walk, n, h, _ in walk_hashes(words, self.most):
            if (walk, n) in self.tables:
                keys, items, places, bits = self.tables[walk, n]
                at = np.flatnonzero(bits[h & np.uint64((1 << 22) - 1)])
                low, high = np.searchsorted(keys, h[at]), np.searchsorted(keys, h[at], "right")
                each = high - low
                which = np.repeat(low, each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                at = np.repeat(at, each)
                found.append(np.stack([items[which], at - places[which], at], 1))
        return np.unique(np.concatenate(found), axis=0)


def _item_blocks(items: DataFrame, most_edits: float) -> Iterator[ItemIndex]:
    ids, words, total = [], [], 0
    for r in items.toLocalIterator():
        for _, _, h, _, _ in word_slices(pa.array([r["text"]], pa.string()), PUNCTUATION):
            if len(h) >= MIN_WORDS:
                ids.append(r["item_id"])
                words.append(h)
                total += len(h)
        if total >= BLOCK_WORDS:
            yield ItemIndex(ids, words, most_edits)
            ids, words, total = [], [], 0
    if ids:
        yield ItemIndex(ids, words, most_edits)


def contaminated(docs: DataFrame, items: DataFrame, most_edits: float = 0.2) -> DataFrame:
    """``doc_id, item_id, start, edits, item_words`` for each document and item
    it contains: the best stretch's first character as a byte offset, and its edits."""
    schema = "doc_id long, item_id long, start long, edits long, item_words long"
    arrow = pa.schema([(c.split()[0], pa.int64()) for c in schema.split(", ")])
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(items.select(F.col("item_id").cast("long"), "text"), most_edits):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches, shared=shared):
            index = shared.value
            for batch in batches:
                ids, rows = batch.column(0), []
                for row, _, words, own, place in word_slices(batch.column(1), PUNCTUATION):
                    if not len(words):
                        continue
                    best: dict[tuple[int, int], tuple[int, int]] = {}
                    tried: set[tuple[int, int]] = set()
                    starts = index.candidates(words)
                    inside = np.searchsorted(own, starts[:, 2], "right") - 1
                    for (item, start, _), d in zip(starts.tolist(), inside.tolist(), strict=True):
                        want, room = index.words[item], index.room[item]
                        near = item, d, start // (room + 1)
                        if near in tried:
                            continue
                        tried.add(near)
                        # All starts that count as near this one, with as many words more as the edits may add.
                        low = max(near[2] * (room + 1) - room, own[d])
                        window = words[low : min((near[2] + 1) * (room + 1) + len(want) + room, own[d + 1])]
                        if np.isin(want, window).sum() < len(want) - room:
                            continue
                        edits, end = edits_within(want, window)
                        if edits <= room and edits < best.get((d, item), (len(want), 0))[0]:
                            begin = low + len(window[:end]) - edits_within(want[::-1], window[:end][::-1])[1]
                            best[d, item] = edits, int(place[begin])
                    rows += [(ids[row + d].as_py(), index.ids[item], start, edits, len(index.words[item])) for (d, item), (edits, start) in best.items()]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], schema=arrow)

        found = found.union(texts.mapInArrow(search, schema))
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

"""Toxicity scores by the nearest labelled examples.

Labelled texts become TF-IDF vectors over the words and word stems that tell the
two labels apart. A text's score is a vote of the ``NEIGHBOURS`` examples of highest exact
cosine, weighted by closeness and smoothed by the share of toxic examples, and
those examples are its evidence. Texts with none of the words get the share of
toxic examples among those without them.

The search is exact. Each word has an inverted list cut into blocks of examples,
and each block keeps its largest weight; a block is read only while the sum of
these bounds can still beat the neighbours found so far.

Learning uses at most ``EXAMPLES`` labelled texts, drawn by a hash of their text.
Labels other than 0 and 1 are ignored. Null and empty texts are scored like any
text without telling words; without any example every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.llm.tables import table
from trailmix.llm.words import PUNCTUATION, word_slices

#: The most labelled texts learned from, and neighbours asked.
EXAMPLES, NEIGHBOURS = 20_000, 15
#: Examples in a block of an inverted list.
BLOCK = 128
#: A word tells labels apart when its likelihood ratio statistic reaches what
#: chance gives one word in ten million. At least three of four texts with it
#: must also be toxic.
TELLING_LEAST = 28.0
#: Words that begin with the same bytes share a stem.
STEM_BYTES = 4


def _features(texts: pa.Array):
    """``(first row, hashes, offsets of each row's hashes)``: every word followed by its stem."""
    words = word_slices(texts, PUNCTUATION)
    for (row, _, h, own, _), (_, _, stems, _, _) in zip(words, word_slices(texts, PUNCTUATION, STEM_BYTES), strict=True):
        yield row, np.stack([h, stems ^ np.uint64(1)], 1).ravel(), 2 * own


def _telling_words(sample: DataFrame) -> np.ndarray:
    """Hashes of all words whose presence tells the label, ascending; ``sample`` has ``text, toxic``."""

    def words(batches):
        for batch in batches:
            labels = np.asarray(batch.column("toxic"))
            for row, h, own in _features(batch.column("text")):
                for k in range(len(own) - 1):
                    w = np.unique(h[own[k] : own[k + 1]])
                    yield pa.RecordBatch.from_pydict({"word": w.view(np.int64), "toxic": np.full(len(w), labels[row + k], np.int64)})

    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return np.zeros(0, np.uint64)
    seen = sample.mapInArrow(words, "word long, toxic long").groupBy("word").agg(F.count(F.lit(1)).alias("all"), F.sum("toxic").alias("in_toxic"))

    def term(part, whole, share):
        return F.when(part > 0, part * F.log(part / (whole * share))).otherwise(0.0)

    a, k, p = F.col("in_toxic"), F.col("all"), toxic / n
    score = 2 * (term(a, k, F.lit(p)) + term(k - a, k, F.lit(1 - p)) + term(toxic - a, n - k, F.lit(p)) + term(n - toxic - k + a, n - k, F.lit(1 - p)))
    telling = seen.filter((a > k * p) & (4 * a >= 3 * k) & (score >= TELLING_LEAST)).select("word").collect()
    return np.sort(np.array([r["word"] for r in telling], np.int64).view(np.uint64))


def _terms(texts: pa.Array, words: np.ndarray):
    """``(offsets, terms)`` for each slice of the texts: the indices in ``words`` of
    the telling words of its texts, and where those of each text begin."""
    bits = np.zeros(1 << 16, bool)
    bits[words & np.uint64(0xFFFF)] = True
    for _, h, own in _features(texts):
        at = np.flatnonzero(bits[h & np.uint64(0xFFFF)])
        term = np.minimum(np.searchsorted(words, h[at]), max(len(words) - 1, 0))
        real = words[term] == h[at] if len(words) else np.zeros(0, bool)
        yield np.searchsorted(at[real], own), term[real]


def _rarity(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """Inverse document frequencies of the words over all of ``docs``."""
    if not len(words):
        return np.zeros(0)

    def count(batches):
        n, seen = 0, np.zeros(len(words), np.int64)
        for batch in batches:
            n += batch.num_rows
            for cut, term in _terms(batch.column("text"), words):
                text = np.repeat(np.arange(len(cut) - 1), np.diff(cut))
                seen += np.bincount(np.unique(text * len(words) + term) % len(words), minlength=len(words))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"term": np.append(-1, some), "n": np.append(n, seen[some])})

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    seen = {r["term"]: r["n"] for r in found}
    return np.log(seen[-1] / np.array([seen[k] for k in range(len(words))])) + 1


def _vectors(texts: pa.Array, words: np.ndarray, idf: np.ndarray):
    """Per text, the indices and unit-length weights of its telling words."""
    for cut, term in _terms(texts, words):
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
            terms, times = np.unique(term[a:b], return_counts=True)
            weights = (1 + np.log(times)) * idf[terms]
            yield terms, weights / max(np.sqrt((weights**2).sum()), 1e-300)


class ExampleIndex:
    """Block-max inverted index of labelled examples."""

    def __init__(self, words: np.ndarray, idf: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray, int, int]]):
        """``rows``: terms, weights, label and id of each example."""
        self.words, self.idf = words, idf
        self.share = sum(r[2] for r in rows) / len(rows) if rows else 0.0
        plain = [y for t, _, y, _ in rows if not len(t)]
        self.plain = (sum(plain) + self.share) / (len(plain) + 1)
        # Examples with alike vectors are neighbours in the lists, which makes the bounds tight.
        rows = sorted((r for r in rows if len(r[0])), key=lambda r: (r[0][np.argsort(-r[1], kind="stable")].tolist(), r[3]))
        self.labels, self.ids = np.array([r[2] for r in rows], float), np.array([r[3] for r in rows], np.int64)
        self.blocks = -(-len(rows) // BLOCK)
        self.most = np.zeros((len(words), self.blocks))
        self.lists: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        found: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for k, (terms, weights, _, _) in enumerate(rows):
            for t, w in zip(terms.tolist(), weights.tolist(), strict=True):
                found.setdefault((t, k // BLOCK), []).append((k % BLOCK, w))
        for (t, b), entries in found.items():
            self.lists[t, b] = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
            self.most[t, b] = self.lists[t, b][1].max()
        self.known: dict[bytes, tuple[float, list[int], list[float]]] = {}

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples, ties by position."""
        bound = weights @ self.most[terms]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable").tolist():
            if bound[b] <= 0 or len(best) == NEIGHBOURS and bound[b] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(terms.tolist(), weights.tolist(), strict=True):
                if (t, b) in self.lists:
                    place, weight = self.lists[t, b]
                    scores[place] += w * weight
            here = np.flatnonzero(scores > 0)
            best, cosines = np.append(best, b * BLOCK + here), np.append(cosines, scores[here])
            keep = np.lexsort((best, -np.round(cosines, 12)))[:NEIGHBOURS]
            best, cosines = best[keep], cosines[keep]
        return best, cosines

    def score(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[int], list[float]]:
        """The vote in 0 to 1, the ids of the examples behind it and their cosines."""
        if not len(terms):
            return self.plain, [], []
        key = terms.tobytes() + np.round(weights, 9).tobytes()
        if key not in self.known:
            at, cosines = self.nearest(terms, weights)
            votes = 1 / (1.05 - cosines)
            value = float((votes @ self.labels[at] + self.share) / (votes.sum() + 1))
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[key] = value, self.ids[at].tolist(), cosines.tolist()
        return self.known[key]


def learn(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """An index of the labelled texts among ``docs`` (``doc_id, text``);
    ``labels`` has ``doc_id, toxic``."""
    labels = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    # Bounded by EXAMPLES, so it can be sent to every executor.
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic").checkpoint()
    words = _telling_words(sample)
    idf = _rarity(docs, words)

    def vectors(batches):
        for batch in batches:
            found = list(_vectors(batch.column("text"), words, idf))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([t for t, _ in found], pa.list_(pa.int64())), pa.array([w for _, w in found], pa.list_(pa.float64()))],
                names=["doc_id", "toxic", "terms", "weights"],
            )

    rows = sample.mapInArrow(vectors, "doc_id long, toxic long, terms array<long>, weights array<double>").collect()
    return ExampleIndex(words, idf, [(np.array(r["terms"], np.int64), np.array(r["weights"]), r["toxic"], r["doc_id"]) for r in rows])


def with_toxicity(docs: DataFrame, index: ExampleIndex, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity``: ``score``, the ids of the nearest
    labelled ``examples`` and their ``cosines``. Runs in the tasks that read ``docs``."""
    from pyspark.sql.functions import arrow_udf

    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = pa.struct([("score", pa.float64()), ("examples", pa.list_(pa.int64())), ("cosines", pa.list_(pa.float64()))])

    @arrow_udf("score double, examples array<long>, cosines array<double>")
    def score(texts: pa.Array) -> pa.Array:
        index = shared.value
        rows = [index.score(t, w) for t, w in _vectors(texts, index.words, index.idf)]
        return pa.array([dict(zip(("score", "examples", "cosines"), r, strict=True)) for r in rows], kind)

    return docs.withColumn("toxicity", score(F.col(text_col).cast("string")))


def _held_out(every: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones:
    the rest (``held_out``) shows how well it does on texts it has not seen."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").filter(~_held_out(5))
    score = F.col("toxicity.score")
    return with_toxicity(docs, learn(docs, labels)).select(
        "doc_id", _held_out(5).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.examples").alias("nearest_examples"), F.col("toxicity.cosines").alias("cosines"),
    )

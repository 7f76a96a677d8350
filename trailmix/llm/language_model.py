"""Probability of whole texts under a hidden Markov model of their words.

Tokens are words and one end per text. Words that make up at least one in
``CLASSES`` training tokens are symbols of their own; all rarer and unknown words
share one symbol and split its probability by their counts plus one. So the model
has the same size for every corpus, while the word counts behind it grow with it.

Training is Baum-Welch: every pass runs over all training texts, and each task
returns its expected counts, which are added up. For training, texts are read as one
stream cut into spans, so that many spans advance together; a span that begins inside a
text starts from the states' long-run shares. Scoring is exact: the
scaled forward recursion over the whole text. Long texts are cut into stretches that
advance at once from every possible state and are then chained.

Null and empty texts have only the end token. Rows without an id count as training
texts; repeated rows are scored, and learned from, each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.llm.tables import BLOCKS, added_up, blocks_of, stored, table
from trailmix.llm.words import word_slices

#: The most frequent symbols, hidden states, and passes over the training texts.
CLASSES, STATES, PASSES = 65_535, 8, 6
#: Tokens in a span of the training stream, spans that advance together, and tokens in a stretch of a long text.
SPAN, SPANS, STRETCH = 256, 2048, 4096
#: Hash of the end token.
END = np.uint64(0x5BD1E995)
#: Weight of the overall shares in each state's word probabilities, in tokens.
SMOOTHING = 50.0


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, hashes, offsets of each row's tokens)``, ends included."""
    for row, end, words, own, _ in word_slices(texts):
        yield row, end, np.insert(words, own[1:], END), own + np.arange(len(own))


def token_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each token occurs in ``texts`` (``text``)."""

    def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

    def count(batches):
        parts, size = [], 0
        for batch in batches:
            for _, _, h, _ in _tokens(batch.column(0)):
                parts.append(h)
                size += len(h)
                if size > 1 << 21:
                    yield summed(parts)
                    parts, size = [], 0
        if parts:
            yield summed(parts)

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Start, move and word probabilities; ``words[0]`` is the shared symbol's row."""

    start: np.ndarray
    moves: np.ndarray
    words: np.ndarray

    @classmethod
    def first(cls, shares: np.ndarray, states: int) -> Model:
        """States that stay, each with its own random leaning to some words."""
        leaning = np.random.default_rng(4).gamma(0.3, size=(len(shares), states)) + 0.05
        words = shares[:, None] * leaning
        moves = np.full((states, states), 0.05 / max(states - 1, 1))
        np.fill_diagonal(moves, 0.95 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), moves, words / words.sum(0))

    @classmethod
    def of(cls, counts: np.ndarray, shares: np.ndarray, states: int) -> Model:
        """From expected counts, as ``expected`` returns them."""
        start, moves, words = counts[0], counts[1 : 1 + states], counts[1 + states :]
        start, moves = start + 0.1, moves + 0.1
        words = words + SMOOTHING * shares[:, None]
        return cls(start / start.sum(), moves / moves.sum(1, keepdims=True), words / words.sum(0))


def expected(symbols: np.ndarray, end: int, model: Model, begins: np.ndarray | bool = True) -> np.ndarray:
    """Expected counts in equally long spans (one per column) of the training
    stream: rows for starts, moves from each state, and each symbol; columns by state.
    ``begins`` tells which spans begin with a text."""
    length, spans = symbols.shape
    k = len(model.start)
    start, moves = model.start.astype(np.float32), model.moves.astype(np.float32)
    seen = model.words.astype(np.float32)[symbols]
    fresh = np.ones((length, spans, 1), bool)
    fresh[0, :, 0] = begins
    fresh[1:, :, 0] = symbols[:-1] == end
    settled = np.linalg.matrix_power(model.moves, 1 << 10).mean(0).astype(np.float32)
    state = np.empty_like(seen)
    for t in range(length):
        now = np.where(fresh[t], start, state[t - 1] @ moves if t else settled) * seen[t]
        state[t] = now / now.sum(1, keepdims=True)
    moved = np.zeros((k, k))
    later = np.ones((spans, k), np.float32)
    for t in range(length - 2, -1, -1):
        ahead = seen[t + 1] * later
        state[t + 1] *= later  # what is known from both sides
        later = np.where(fresh[t + 1], np.float32(1), ahead @ moves.T)
        later /= (state[t] * later).sum(1, keepdims=True)
        # ``later`` is scaled by the same number that scales each pair of states.
        scale = (state[t] @ moves * ahead).sum(1, keepdims=True)
        moved += (state[t] * ~fresh[t + 1] / scale).T @ ahead
    state[0] *= later
    total = np.concatenate([np.where(fresh, state, 0).sum((0, 1))[None], moved * model.moves, np.zeros((len(model.words), k))])
    at = symbols.ravel()
    for s in range(k):
        total[1 + k :, s] = np.bincount(at, state[:, :, s].ravel(), len(model.words))
    return total


def log_likelihoods(symbols: np.ndarray, own: np.ndarray, model: Model) -> np.ndarray:
    """Natural logarithm of the probability of each text; ``own`` has the offsets
    of each text's symbols, of which it has at least one."""
    k = len(model.start)
    stretches = -(-np.diff(own) // STRETCH)
    text = np.repeat(np.arange(len(stretches)), stretches)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begin = own[text] + nth * STRETCH
    size = np.minimum(own[text + 1] - begin, STRETCH)
    # A text's first stretch runs once, any other from each state before it.
    runs = np.where(nth, k, 1)
    first_run = np.cumsum(runs) - runs
    of = np.repeat(np.arange(len(text)), runs)
    state = np.where(nth[of, None] > 0, model.moves[np.arange(len(of)) - first_run[of]], model.start) if len(of) else np.zeros((0, k))
    order = np.argsort(-size[of], kind="stable")
    state, at = state[order], begin[of[order]]
    logs = np.zeros(len(of))
    active = np.searchsorted(-size[of[order]], -np.arange(size.max(initial=0)), "left")
    for t, n in enumerate(active.tolist()):
        now = (state[:n] @ model.moves if t else state[:n]) * model.words[symbols[at[:n] + t]]
        total = now.sum(1)
        logs[:n] += np.log(total)
        state[:n] = now / total[:, None]
    back = np.argsort(order)
    state, logs = state[back], logs[back]
    out = logs[first_run[nth == 0]]
    last = state[first_run[nth == 0]]
    for s in np.flatnonzero(nth).tolist():
        r = slice(first_run[s], first_run[s] + k)
        top = logs[r].max()
        now = (last[text[s]] * np.exp(logs[r] - top)) @ state[r]
        out[text[s]] += top + np.log(now.sum())
        last[text[s]] = now / now.sum()
    return out


def train(symbols: DataFrame, shares: np.ndarray, end: int, states: int = STATES, passes: int = PASSES) -> Model:
    """A model of the texts in ``symbols`` (``symbols``: 16-bit numbers as bytes)."""
    model = Model.first(shares, states)
    for _ in range(passes):
        shared = symbols.sparkSession.sparkContext.broadcast(model)

        def count(batches, shared=shared):
            total, waiting, last = 0.0, np.zeros(0, np.uint16), end

            def counts(spans: np.ndarray, last: int) -> np.ndarray:
                return expected(spans.T, end, shared.value, np.append(last, spans[:-1, -1]) == end)

            for batch in batches:
                waiting = np.concatenate([waiting, np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2")])
                while len(waiting) >= SPAN * SPANS:
                    total = total + counts(waiting[: SPAN * SPANS].reshape(SPANS, SPAN), last)
                    last = waiting[SPAN * SPANS - 1]
                    waiting = waiting[SPAN * SPANS :]
            whole = len(waiting) // SPAN * SPAN
            for rest in (waiting[:whole].reshape(-1, SPAN), waiting[whole:].reshape(1, -1)):
                if rest.size:
                    total = total + counts(rest, last)
                    last = rest[-1, -1]
            if np.ndim(total):
                yield blocks_of(total)

        counts = added_up(symbols.select("symbols").mapInArrow(count, BLOCKS), np.float64)
        shared.destroy()
        if not len(counts):  # nothing to learn from
            break
        model = Model.of(counts.reshape(-1, states), shares, states)
    return model


def text_likelihoods(docs: DataFrame, learn: Column, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``), learning from those where
    ``learn`` is true: ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (all words independent, counts plus one) and
    ``score`` (the model), both as base-10 logarithms."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(True)).alias("learn"))
    counts = stored(token_counts(texts.filter("learn")), "words")
    n, v = (x or 0 for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    own = (F.col("n") * CLASSES >= n) | (F.col("word") == int(END))
    # At most CLASSES words can reach this share.
    top = sorted((r["word"] % (1 << 64), r["n"]) for r in counts.filter(own).collect())
    words, times = np.array([w for w, _ in top], np.uint64), np.array([c for _, c in top], float)
    rare_mass = n - times.sum() + v - len(top) + 1
    shares = np.append(rare_mass, times) / (rare_mass + times.sum())
    end = int(np.searchsorted(words, END)) + 1

    def encode(batches):
        for batch in batches:
            symbols, rare = [], []
            for _, _, h, at in _tokens(batch.column(1)):
                place = np.minimum(np.searchsorted(words, h), max(len(words) - 1, 0))
                known = words[place] == h if len(words) else np.zeros(len(h), bool)
                symbol = np.where(known, place + 1, 0).astype("<u2")
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    symbols.append(symbol[a:b].tobytes())
                    rare.append(h[a:b][~known[a:b]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(symbols, pa.binary()), pa.array(rare, pa.list_(pa.int64()))], names=["doc_id", "learn", "symbols", "rare"]
            )

    encoded = texts.mapInArrow(encode, "doc_id long, learn boolean, symbols binary, rare array<long>")
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "symbols")
    model = spark.sparkContext.broadcast(train(encoded.filter("learn"), shares, end, states, passes))
    plain = np.log10(np.append(0, times) + 1)

    def score(batches):
        for batch in batches:
            each = batch.column(1).to_pylist()
            at = np.cumsum([0] + [len(b) // 2 for b in each])
            symbols = np.frombuffer(b"".join(each), "<u2")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(at)), pa.array(np.add.reduceat(symbols == 0, at[:-1], dtype=np.int64)),
                 pa.array(np.add.reduceat(plain[symbols], at[:-1])), pa.array(log_likelihoods(symbols, at, model.value) / np.log(10))],
                names=["row", "n_tokens", "n_rare", "frequent", "model"],
            ) if each else batch.select(["row"])

    scored = encoded.select("row", "symbols").mapInArrow(score, "row long, n_tokens long, n_rare long, frequent double, model double")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts.filter(~own), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare"), F.count(F.lit(1)).alias("known"))
    known, rare_part = F.coalesce("known", F.lit(0)), F.coalesce("rare", F.lit(0.0))
    return encoded.select("row", "doc_id", "learn").join(scored, "row").join(rare, "row", "left").select(
        "doc_id", "learn", "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + known).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("frequent") + rare_part - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("model") + rare_part - F.col("n_rare") * float(np.log10(rare_mass))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihoods of all documents, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = text_likelihoods(table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

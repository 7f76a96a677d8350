"""Near-duplicate texts: a size-aware join of word-shingle sets by Jaccard similarity.

Two different sets link when ``100 * |A and B| >= 80 * |A or B|``. Sets are
ordered by how common their shingles are, rarest first, so that sets similar
enough must share the first elements of that order:

- **light** sets (few shingles) enumerate all pairs of their leading elements;
  two similar sets share at least one such pair, and few others do;
- **heavy** sets scan the inverted lists of single leading elements;
- the size that parts them is the one with the least cost over all sets: keys
  enumerated against list entries read.

Lists never become all pairs of their members. The place of a shared element in a set
says how many more the set can share, and so how large a partner may be. Members that
rule each other out that way are never compared; of texts that only share a common
passage, these are all. The others are first compared with one member of one of their
lists, then with one of each list where it has another group, three times over, beginning with
the one that meets most texts; only members of groups still apart are compared further. Equal sets are one set throughout.

Null and empty texts have no shingles and link with nothing. Rows may repeat:
equal ids are one document each time they occur, rows without an id are
reported as they are, linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmix.llm.tables import BLOCKS, added_up, blocks_of, stored, table
from trailmix.llm.words import shingle_sets, word_slices
from trailmix.operators.graph import link_components

#: Cells of the table that estimates how many texts hold a shingle. It only
#: decides the order of shingles, so its precision affects speed, not results.
CELLS = 1 << 18
#: The largest set that may enumerate pairs.
LIGHT_MOST = 64
#: The doublings of the largest table of bins.
BINS = 16
#: How often each list compares its members with one of them before it compares those still apart.
ROUNDS = 3
#: Up to this many document ids are sent to the tasks that read the texts; above it the texts are shuffled.
BROADCAST_IDS = 2_000_000


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for row, _, hashes, own, _ in word_slices(batch.column(1)):
            for k, s in enumerate(shingle_sets(hashes, own, size)):
                yield ids[row + k], s


def shingle_commonness(texts: DataFrame, size: int = 5) -> np.ndarray:
    """How many texts hold a shingle of each hash cell, counted over all texts.
    The result has ``CELLS`` numbers however large the input is."""

    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for _, s in _sets(batches, size):
            total[(s % np.uint64(CELLS)).astype(np.int64)] += 1
        if total.any():
            yield blocks_of(total)

    out = added_up(texts.mapInArrow(count, BLOCKS), np.int64)
    return out if len(out) else np.zeros(CELLS, np.int64)


def _ranks(cells: np.ndarray) -> np.ndarray:
    """0 for cells as full as most, above that the doublings of their excess."""
    usual = np.median(cells)
    excess = np.maximum(cells - usual - 6 * np.sqrt(usual + 1), 1)
    return np.floor(np.log2(excess)).astype(np.uint8)


def leading_shingles(texts: DataFrame, cells: np.ndarray, size: int, percent: int) -> DataFrame:
    """``doc_id, n, same_a, same_b, lead, scan, bins`` per text: the set's size, its
    128-bit fingerprint, the leading shingles that a similar set must share two
    of, the expected entries in the inverted lists of all but the last, and the
    number of shingles in each bin of a hash table as large as the set."""
    shared = texts.sparkSession.sparkContext.broadcast((_ranks(cells), np.maximum(cells - np.median(cells), 0)))

    def lead(batches):
        ranks, excess = shared.value
        for batch in batches:
            out = {k: [] for k in ("doc_id", "n", "same_a", "same_b", "lead", "scan", "bins")}
            for doc, s in _sets([batch], size):
                n = len(s)
                cell = (s % np.uint64(CELLS)).astype(np.int64)
                keep = min(n, n - (percent * n + 99) // 100 + 2)
                # Stable: equal ranks stay in hash order, the same in every set.
                order = np.argsort(ranks[cell], kind="stable")[:keep]
                out["doc_id"].append(doc)
                out["n"].append(n)
                out["same_a"].append(int(np.bitwise_xor.reduce(s).view(np.int64)) if n else 0)
                out["same_b"].append(int((s * (s | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                out["lead"].append(s[order].view(np.int64))
                out["scan"].append(float(excess[cell[order[:-1]]].sum()))
                bins = np.uint64(1 << min(max(n - 1, 0).bit_length(), BINS))
                out["bins"].append(np.minimum(np.bincount((s % bins).astype(np.int64), minlength=int(bins)), 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("doc_id", pa.int64()), ("n", pa.int64()), ("same_a", pa.int64()), ("same_b", pa.int64()), ("lead", pa.list_(pa.int64())), ("scan", pa.float64()), ("bins", pa.binary())]
            ))

    return texts.mapInArrow(lead, "doc_id long, n long, same_a long, same_b long, lead array<long>, scan double, bins binary")


def light_boundary(sets: DataFrame) -> int:
    """The size up to which enumerating pairs costs less than scanning lists."""
    m = F.size("lead")
    by_size = sets.filter((F.col("n") > 0) & (F.col("n") <= LIGHT_MOST)).groupBy("n").agg(
        F.sum(m * (m - 1) / 2).alias("pairs"), F.sum(m - 1 + F.col("scan")).alias("lists")
    ).collect()
    gain = {r["n"]: r["lists"] - r["pairs"] for r in by_size}
    sums = np.cumsum([0.0] + [gain.get(n, 0.0) for n in range(1, LIGHT_MOST + 1)])
    return int(np.argmax(sums))


def _keys(sets: DataFrame, light: int, percent: int) -> DataFrame:
    """``key, doc_id, n, most``: pairs of leading shingles for sets up to ``light``,
    single ones for larger sets and for those near enough in size to link with one.

    If a key holds the first elements that two sets share, all others come after it in both
    sets. ``most`` is the size of the largest partner for which the rest is enough.
    """
    single_from = (percent * (light + 1) + 99) // 100
    lead, n = F.col("lead"), F.col("n")
    entry = lambda key, shared: F.struct(key.alias("key"), (F.floor(shared * (100 + percent) / percent) - n).alias("most"))
    pair = lambda x, i: F.transform(F.slice(lead, i + 2, F.size(lead)), lambda y, j: entry(F.xxhash64(F.least(x, y), F.greatest(x, y)), n - i - j))
    none = F.array().cast("array<struct<key: bigint, most: bigint>>")
    keys = F.concat(
        F.when(n <= light, F.flatten(F.transform(lead, pair))).otherwise(none),
        F.when(n >= single_from, F.transform(F.slice(lead, 1, F.greatest(F.size(lead) - 1, F.lit(1))), lambda x, i: entry(x, n - i))).otherwise(none),
    )
    return sets.select(F.inline(keys), "doc_id", "n")


def _size_class(n) -> F.Column:
    """Sizes that differ by about two percent or less share a class."""
    return F.floor(F.log(n) * 50)


def possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that may be similar enough: two sets share at most the
    smaller number in each bin."""

    def check(batches):
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*[batch.column(c).to_pylist() for c in ("na", "nb", "xa", "xb")], strict=True):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                size = min(len(x), len(y))
                x, y = (z if len(z) == size else z.reshape(-1, size).sum(0, dtype=np.int64) for z in (x, y))
                # A full bin may hold more than it says.
                most = min(n, m) if 255 in x or 255 in y else int(np.minimum(x, y).sum())
                keep.append((100 + percent) * most >= percent * (n + m))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("na"), F.col("bins").alias("xa"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("nb"), F.col("bins").alias("xb"))
    near = (F.col("na") * 100 >= F.col("nb") * percent) & (F.col("nb") * 100 >= F.col("na") * percent)
    return pairs.join(x, "a").join(y, "b").filter(near).select("a", "b", "na", "nb", "xa", "xb").mapInArrow(check, "a long, b long")


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose texts (``doc_id, text``) are similar enough."""

    def whole(batches):
        for batch in batches:
            ids, out = [], []
            for doc, s in _sets([batch], size):
                ids.append(doc)
                out.append(s.tobytes())
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "shingles": pa.array(out, pa.binary())})

    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("sa"), batch.column("sb"), strict=True):  # read in place
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(x, y)
                both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    full = texts.join(wanted, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(whole, "doc_id long, shingles binary")
    full = stored(full.dropDuplicates(["doc_id"]), "sets")
    x = full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    y = full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "sa", "sb").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs``; the component
    is the smallest id reachable over links, the row's own included."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(leading_shingles(texts, shingle_commonness(texts, size), size, percent), "leading")
    filled = sets.filter((F.col("n") > 0) & F.col("doc_id").isNotNull())
    same = stored(filled.groupBy("n", "same_a", "same_b").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")), "equal")
    firsts = filled.join(same.filter("rows > 1"), ["n", "same_a", "same_b"], "left").filter("first is null or doc_id = first").dropDuplicates(["doc_id"])
    firsts = stored(firsts.select("doc_id", "n", "lead", "bins"), "firsts")

    by_key = Window.partitionBy("key")
    member = lambda *order: F.min(F.struct(*order, "doc_id", "n", "most")).over(by_key)
    lists = _keys(firsts, light_boundary(sets), percent).select("*", F.count(F.lit(1)).over(by_key).alias("members"), F.min("n").over(by_key).alias("least"), member().alias("hub"))
    lists = stored(lists.filter((F.col("members") > 1) & (F.col("most") >= F.col("least"))).drop("least"), "lists")
    fits = (F.col("n") <= F.col("hub.most")) & (F.col("hub.n") <= F.col("most"))

    def linked_among(pairs: DataFrame) -> DataFrame:
        return stored(verified(stored(possible(pairs, firsts, percent), "possible"), texts, size, percent), "links")

    def mixed(lists: DataFrame, links: DataFrame) -> DataFrame:
        """Lists whose members are not all in one group yet, with each member's group."""
        groups = link_components(links, "a", "b").withColumnRenamed("node", "doc_id")
        lists = lists.join(groups, "doc_id", "left").select("key", "doc_id", "n", "most", "met", F.coalesce("component", "doc_id").alias("group"))
        return stored(lists.select("*", F.min("group").over(by_key).alias("low"), F.max("group").over(by_key).alias("high")).filter("low != high").drop("low", "high"), "mixed")

    # One comparison per text settles most groups, however many lists they share.
    first = lists.filter((F.col("doc_id") != F.col("hub.doc_id")) & fits).groupBy(F.col("doc_id").alias("b")).agg(F.min("hub.doc_id").alias("a"))
    links = linked_among(first.select("a", "b"))
    # The text that meets most others in its lists is the likeliest to be what they were copied from.
    lists = mixed(lists.withColumn("met", F.sum("members").over(Window.partitionBy("doc_id"))), links)
    for k in range(ROUNDS):
        order = F.xxhash64("doc_id", F.lit(k)) if k else -F.col("met")
        pairs = lists.withColumn("hub", member(order.alias("order"), "group")).filter((F.col("group") != F.col("hub.group")) & fits)
        links = links.union(linked_among(pairs.select(F.least("hub.doc_id", "doc_id").alias("a"), F.greatest("hub.doc_id", "doc_id").alias("b")).distinct()))
        lists = mixed(lists, links)
    # The larger set of a pair looks for the sizes that it can link with.
    low, high = F.ceil(F.col("n") * percent / 100), F.least("n", "most")
    large = lists.filter(low <= high).select("*", F.explode(F.sequence(_size_class(low), _size_class(high))).alias("class"))
    x, y = lists.withColumn("class", _size_class("n")).alias("x"), large.alias("y")
    apart = (F.col("x.group") != F.col("y.group")) & (F.struct("x.n", "x.doc_id") < F.struct("y.n", "y.doc_id"))
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.class") == F.col("y.class")) & apart & (F.col("x.n") <= F.col("y.most")) & (F.col("y.n") <= F.col("x.most")))
    links = links.union(linked_among(rest.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()))

    groups = link_components(links, "a", "b").select(F.col("node").alias("first"), "component")
    known = sets.select("doc_id", F.col("n").alias("n_shingles"), "n", "same_a", "same_b")
    known = known.join(same.select("n", "same_a", "same_b", "first"), ["n", "same_a", "same_b"], "left").join(groups, "first", "left")
    linked = F.col("doc_id").isNotNull() & (F.col("n") > 0)
    return known.select("doc_id", "n_shingles", F.when(linked, F.coalesce("component", "first")).otherwise(F.col("doc_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, folder, "documents"))

"""Token ids of a corpus in compressed files, in order of document id.

A file holds segments: runs of whole documents of about ``SEGMENT`` ids. The ids
of a segment are cut into blocks of ``BLOCK``; each block is transposed, so that
first bytes stand together, then second bytes and so on, and every such plane is
compressed by itself. Token ids are small numbers: their upper planes hold little
and shrink to almost nothing. A segment's index has the size of each plane, so any
block can be read without the others.

The files are Parquet, one row per segment: ``part`` and ``first`` (the file and the
number of ids before the segment in it), ``doc_ids``, ``ends`` (of each document in
the segment), ``planes`` (the index) and ``data``.

Null and empty texts have only the end id. Rows with equal ids follow one another
in the order of their texts; rows without an id come first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.llm.tables import table
from trailmix.llm.tokens import encoder, shared_description, vocabulary
from trailmix.session import work_path

SEGMENT, BLOCK = 1 << 20, 1 << 16
_WIDTH = 4


def pack_planes(ids: np.ndarray, level: int = 3) -> tuple[list[int], bytes]:
    """The compressed size of each plane of each block, and all planes."""
    press = zstandard.ZstdCompressor(level=level)
    planes = [
        press.compress(np.ascontiguousarray(plane))
        for at in range(0, len(ids), BLOCK)
        for plane in ids[at : at + BLOCK].astype("<u4").view(np.uint8).reshape(-1, _WIDTH).T
    ]
    return [len(p) for p in planes], b"".join(planes)


def unpack_planes(sizes: list[int], data: bytes) -> np.ndarray:
    """What ``pack_planes`` was given."""
    press, blocks, at = zstandard.ZstdDecompressor(), [], 0
    for k in range(0, len(sizes), _WIDTH):
        planes = []
        for size in sizes[k : k + _WIDTH]:
            planes.append(np.frombuffer(press.decompress(data[at : at + size]), np.uint8))
            at += size
        blocks.append(np.stack(planes, 1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


_FILE = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int64())), ("planes", pa.list_(pa.int32())), ("data", pa.binary()),
])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id, text``), each followed by ``end_id``, into files under ``path``."""
    description = shared_description(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(description)
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, ends, parts, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            planes, data = pack_planes(np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_pylist([dict(zip(_FILE.names, (part, first, size, doc_ids, ends, planes, data), strict=True))], _FILE)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in batch.column(1)), strict=True):
                parts += [ids, end]
                size += len(parts[-2]) // _WIDTH + 1
                doc_ids.append(doc)
                ends.append(size)
                if size >= SEGMENT:
                    yield row()
                    first += size
                    doc_ids, ends, parts, size = [], [], [], 0
        if doc_ids:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(segments, "part int, first long, n_ids long, doc_ids array<long>, ends array<long>, planes array<int>, data binary").write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files under ``path``: the
    number of ids before it in the corpus, and its own as little-endian 32-bit integers."""
    files = spark.read.parquet(path)
    # One number per file; files are in the order of their documents.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0] + [r["n"] for r in sizes]).tolist(), strict=False))
    before = spark.sparkContext.broadcast(before)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {k: batch.column(k)[r].as_py() for k in _FILE.names}
                ids = unpack_planes(row["planes"], row["data"]).tobytes()
                starts = [0, *row["ends"][:-1]]
                own = [ids[_WIDTH * a : _WIDTH * b] for a, b in zip(starts, row["ends"], strict=True)]
                first = before.value[row["part"]] + row["first"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([first + a for a in starts], pa.int64()), pa.array(own, pa.binary())], names=["doc_id", "start", "ids"]
                )

    return files.select(*_FILE.names).mapInArrow(documents, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    path = work_path(spark, "llm", f"tokens-{uuid.uuid4().hex}")
    write_tokens(table(spark, folder, "documents"), path, tokenizer or vocabulary(), end_id=2)
    ids = F.col("ids")
    return read_tokens(spark, path).select("doc_id", "start", (F.length(ids) / _WIDTH).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))

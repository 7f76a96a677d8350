"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote, so a stopped run loses one stage at
most. All but the last keep the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.llm import decontamination, jaccard_join, packing, pii, toxicity
from trailmix.llm.tables import table
from trailmix.llm.tokens import vocabulary
from trailmix.session import work_path


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: whole documents by their place, since ids may be missing or repeat.
    A written table gives every row the same number each time it is read."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are closer to harmless labelled examples than to toxic ones.
    Those without text are kept unless most labelled examples are toxic."""
    index = toxicity.learn(docs, table(spark, folder, "labels"))
    whole = docs.select(F.struct("*").alias("doc"))
    return toxicity.with_toxicity(whole, index, "doc.text").filter("toxicity.score < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that of least id, and of equal ids
    the first. Documents without an id come last, those without words are all kept."""
    rows = _numbered(docs)
    groups = jaccard_join.near_duplicates(rows.select("row", "doc.text"), "row").select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select("row", "doc.doc_id").join(groups, "row")
    kept = ids.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, those without text included."""
    rows = _numbered(docs)
    found = decontamination.contaminated(rows.select(F.col("row").alias("doc_id"), "doc.text"), table(spark, folder, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def mask_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data replaced by its kind; a column ``n_chars`` follows the new text.
    Null and empty texts stay as they are."""
    out = docs.withColumn("text", pii.masked("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a training sequence. A
    document without text is its end mark alone; ids are passed on as they are."""
    return packing.pack(packing.token_pieces(docs, vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage in turn over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    path = work_path(spark, "pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs

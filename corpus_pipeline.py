"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored
before the next one reads it: toxic documents go, then exact and near copies, then
personal data is redacted, and what is left is packed into sequences. Copies are removed
by row, not by doc_id, which may be null or stand in several rows. All stages but the last
keep the columns of their documents, whatever their names, and an empty table stays one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import exact_dedup, near_dedup, packing, pii, toxicity
from fleetpulse.llm.tables import corpus_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half. Null and empty texts stay."""
    weights = toxicity.train(docs, corpus_table(spark, data_dir, "labels"))
    return docs.filter((F.coalesce(F.length("text"), F.lit(0)) == 0) | (toxicity.toxicity(F.col("text"), weights) < 0.5))


def _numbered(docs: DataFrame) -> DataFrame:
    """``row_id, document`` with all columns in ``document``; stored, so that a row's number never changes."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), whole.alias("document")), "numbered_documents")


def _texts(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("row_id").alias("doc_id"), "document.text")


def _one_of_each(numbered: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The document of each group that ``best`` chooses, an aggregate with a row_id. ``groups`` has row_id and group."""
    ids = numbered.select("row_id", "document.doc_id")
    chosen = ids.join(groups, "row_id").groupBy("group").agg(best.alias("_best")).select("_best.row_id")
    return numbered.join(chosen, "row_id", "left_semi").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts the document with the largest id."""
    rows = _numbered(docs)
    groups = exact_dedup.exact_duplicates(_texts(rows)).select(F.col("doc_id").alias("row_id"), F.col("keep_id").alias("group"))
    return _one_of_each(rows, groups, F.max(F.struct("doc_id", "row_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the least id."""
    rows = _numbered(docs)
    groups = near_dedup.near_duplicates(_texts(rows)).select(F.col("doc_id").alias("row_id"), F.col("component_id").alias("group"))
    return _one_of_each(rows, groups, F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    redacted = docs.withColumn("text", pii.redacted(F.col("text"), pii.train(spark)))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

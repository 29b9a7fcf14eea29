"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``.  ``run`` applies them in order,
starting from the table ``documents`` in ``data_dir``, and writes what each one
keeps, so that a lost executor costs one stage at most.

Each stage reads its documents from files, and tells rows apart by the file and
position they come from.  So rows that share an id, or have none, are judged
each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm import jobs
from shopmarts.llm.exact_dedup import exact_groups
from shopmarts.llm.ngram_join import similar_groups
from shopmarts.llm.pseudonyms import pseudonymised
from shopmarts.llm.quality import fit_quality_model, quality_verdicts
from shopmarts.llm.work import written


#: Tells rows apart, and orders them by id, those without one last.
ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with the column ``ROW``."""
    read = docs.metadataColumn("_metadata")
    row = F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        read["file_path"].alias("file"),
        read["row_index"].alias("at"),
    )
    return docs.withColumn(ROW, row)


def keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``rows`` names, without ``ROW``."""
    return docs.join(rows.select(ROW), ROW, "left_semi").drop(ROW)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops short, repetitive and low-quality documents."""
    model = fit_quality_model(docs, jobs.table(spark, data_dir, "labels"))
    rows = numbered(docs)
    return keep(rows, quality_verdicts(rows, model, id_col=ROW).where("kept")).select(docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of all documents with the same text, the one with the smallest id."""
    rows = numbered(docs)
    return keep(rows, exact_groups(rows, id_col=ROW).where("kept")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near duplicates."""
    rows = numbered(docs)
    return keep(rows, similar_groups(rows, id_col=ROW).where(F.col(ROW) == F.col("component_id"))).select(docs.columns)


def pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal values and secrets by pseudonyms."""
    changed = pseudonymised(docs, jobs.pseudonym_key())
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 1024."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact deduplication", exact_dedup),
    ("near deduplication", near_dedup),
    ("pseudonyms", pseudonyms),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

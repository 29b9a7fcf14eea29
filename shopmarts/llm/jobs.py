"""Corpus jobs: each applies one operator to the tables in a folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
``data_dir`` holds the Parquet tables ``documents``, ``pages`` and ``labels``.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm import alignment, bpe, exact_dedup, factorisation, licenses, line_dedup, ngram_join, packing, passages, pseudonyms, quality, url_filter

END_OF_TEXT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents with their place in sequences of 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of each document, and which one of it stays."""
    return exact_dedup.exact_groups(table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    coded = bpe.decode(bpe.encode(table(spark, data_dir, "documents"), path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of each document."""
    docs = table(spark, data_dir, "documents")
    return quality.quality_verdicts(docs, quality.fit_quality_model(docs, table(spark, data_dir, "labels")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their spans."""
    return licenses.license_matches(table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values and secrets replaced by pseudonyms."""
    return pseudonyms.pseudonymised(table(spark, data_dir, "documents"), pseudonym_key())


def pseudonym_key() -> str:
    """The key named by ``PSEUDONYM_KEY``; without it pseudonyms are the same for everyone."""
    return os.environ.get("PSEUDONYM_KEY", "unkeyed")


#: Which sites to take: a host with its subdomains, and how the path begins.
SITE_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return url_filter.judged_urls(table(spark, data_dir, "pages"), SITE_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return ngram_join.similar_groups(table(spark, data_dir, "documents"))


def passages_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that an earlier one already has."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of those that are not held out."""
    docs, metadata = table(spark, data_dir, "documents"), ["n_chars"]
    labels = table(spark, data_dir, "labels").where(~factorisation.is_held_out())
    scored = factorisation.quality_scores(docs, factorisation.fit_machine(docs, labels, metadata), metadata)
    return scored.select("doc_id", factorisation.is_held_out().alias("held_out"), "score", "predicted")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual their overlaps are."""
    return alignment.aligned_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))

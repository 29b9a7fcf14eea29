"""Small tables of made-up texts for the tests of corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SPACES = " \t\n\v\f\r"


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]], partitions: int = 3) -> DataFrame:
    """Ids and texts, with extra columns whose names operators use for their own results."""
    clashing = "kept boolean, group_size int, length string, row long, key string, size int, class int, line int, ids int, sequence_id string, n_replaced string"
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    return df.selectExpr("*", *[f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in clashing.split(", ")])


def split_words(text: str | None) -> list[str]:
    """Words as the operators see them: runs without ASCII white space."""
    for c in SPACES:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def lower_ascii(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")

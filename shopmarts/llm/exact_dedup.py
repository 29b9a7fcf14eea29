"""Exact duplicates by a tree of merged digest runs.

Every row gets the SHA-256 digest of its normalised text and belongs to one of
``fan_in ** levels`` runs, chosen by its id.  A run is reduced to one entry per
digest: the first row and the number of rows.  Each round merges ``fan_in``
neighbouring runs into one, again keeping the first row per digest, until a
single run holds the result for all rows.  The result then goes back down the
same tree.  However many copies a text has, a merge sees at most ``fan_in``
entries of it, so a text that fills a third of the table burdens no task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.work import written

#: White space that counts as one space when texts are compared.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_in: int = 16,
    levels: int = 2,
) -> DataFrame:
    """The group of equal texts that each row belongs to.

    Returns one row per input row: the id, ``keep_id`` (the smallest id in the
    group), ``group_size``, ``kept`` and ``text_sha256``.  Null and empty texts
    are equal.  Of rows that repeat the smallest id, exactly one is kept.  A
    null id sorts after all others, so it is kept only where no row of the
    group has an id.  Other columns of ``docs`` are ignored, whatever their
    names; an empty table gives an empty result.
    """
    digests = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.sha2(normalised(F.col(text_col)), 256).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    ).withColumn("run", F.pmod(F.xxhash64("id", "row"), F.lit(fan_in**levels)))
    run = digests.select("run", "digest", F.struct(F.isnull("id").alias("no_id"), "id", "row").alias("first"), F.lit(1).cast("long").alias("size"))
    merged = [run.groupBy("run", "digest").agg(F.min("first").alias("first"), F.sum("size").alias("size"))]
    for _ in range(levels):
        run = merged[-1].withColumn("run", F.expr(f"run div {fan_in}"))
        merged.append(run.groupBy("run", "digest").agg(F.min("first").alias("first"), F.sum("size").alias("size")))
    result = merged.pop()
    while merged:
        entries = merged.pop().select(F.col("run").alias("below"), "digest", F.expr(f"run div {fan_in}").alias("run"))
        result = entries.join(result, ["run", "digest"]).select(F.col("below").alias("run"), "digest", "first", "size")
    return digests.join(result, ["run", "digest"]).select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )

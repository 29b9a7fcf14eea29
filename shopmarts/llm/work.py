"""Written intermediate tables.

Iterative operators cut their lineage by writing a table under the shared
folder of ``spark.checkpoint.dir`` and reading it back, so that losing an
executor never repeats more than the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopmarts.session import new_work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back from there."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

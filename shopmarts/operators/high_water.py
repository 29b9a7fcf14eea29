"""Load-time high-water marks for incremental selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.sources.landing import ts_literal


def high_water_mark(target: DataFrame | None, column: str = "_loaded_at") -> dt.datetime | None:
    """Greatest non-NULL value of ``column`` in ``target``; None for a missing or empty target.

    One aggregate over one column: Parquet scans only that column.
    """
    if target is None:
        return None
    return target.agg(F.max(column).alias("m")).first()["m"]


def above_mark(source: DataFrame, mark: dt.datetime | None, column: str = "_loaded_at") -> DataFrame:
    """Rows strictly newer than ``mark``; every row when there is no mark.

    The mark is a literal, so the filter is pushed into the Parquet scan.
    """
    if mark is None:
        return source
    return source.filter(F.col(column) > ts_literal(mark))


def high_water_filter(
    source: DataFrame,
    target: DataFrame | None,
    column: str = "_loaded_at",
    target_column: str | None = None,
) -> DataFrame:
    """Select source rows that landed strictly after the newest row already in ``target``."""
    return above_mark(source, high_water_mark(target, target_column or column), column)

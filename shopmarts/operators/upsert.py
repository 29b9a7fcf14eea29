"""Keyed upserts and whole-partition replacement as DataFrame algebra.

Parquet tables cannot be merged in place, so an upsert is expressed as
``target ANTI JOIN delta-keys UNION delta``: matching target rows are
replaced, the rest of the target is kept and nothing is deleted.  The
result is written as a new table version by the caller.

Spark chooses how to join the delta's keys by their size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_matching(
    target: DataFrame,
    keys_df: DataFrame,
    keys: list[str],
    null_safe: bool = False,
) -> DataFrame:
    """Target rows whose key equals no row of ``keys_df``.

    With plain equality a NULL key never matches, so such target rows stay.
    """
    distinct_keys = keys_df.select(*keys).distinct()
    renamed = distinct_keys.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    cond = reduce(
        lambda a, b: a & b,
        [
            target[k].eqNullSafe(renamed[f"__k_{k}"])
            if null_safe
            else target[k] == renamed[f"__k_{k}"]
            for k in keys
        ],
    )
    return target.join(renamed, cond, "left_anti")


def upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: str | list[str],
    null_safe: bool = False,
) -> DataFrame:
    """Replace target rows whose key matches a delta row; insert every delta row.

    Repeated delta keys are all kept.  Applying the same delta twice gives
    the same rows as applying it once (for non-NULL keys).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = drop_matching(target, delta, keys, null_safe)
    return kept.unionByName(delta.select(*target.columns))


def replace_partitions(
    target: DataFrame,
    rebuilt: DataFrame,
    column: str,
    values: DataFrame,
) -> DataFrame:
    """Replace whole slices of ``target``: drop rows whose ``column`` is in ``values``
    (NULL compared as a value) and add ``rebuilt``, which must hold exactly those slices.
    """
    kept = drop_matching(
        target, values.select(F.col(values.columns[0]).alias(column)), [column], True
    )
    return kept.unionByName(rebuilt.select(*target.columns))

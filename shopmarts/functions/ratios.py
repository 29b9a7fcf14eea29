"""Guarded ratios kept in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPE = "decimal(38,6)"


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to 6 places; NULL when den is 0 or NULL.

    Decimal division in Spark rounds half up at the result scale, so the
    quotient is exact before that single rounding.
    """
    return F.when(den != 0, F.try_divide(num, den)).cast(RATIO_TYPE)

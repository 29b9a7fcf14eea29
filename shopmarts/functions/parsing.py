"""Column expressions that turn landed text into typed values.

Money text is accepted only when, after dropping surrounding space
characters, it is an optional sign, digits, an optional fraction and an
optional exponent.  Anything else -- empty text, letters, currency
symbols, thousands separators, ``NaN`` -- becomes NULL instead of failing
the load.  All work stays in JVM-side expressions so whole-stage codegen
covers it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation, nothing else; \z, unlike $, allows no line break at the end.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

MONEY_TYPE = "decimal(18,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters (tabs are kept)."""
    return F.trim(_col(c))


def is_number_text(c: str | Column) -> Column:
    """True when the text (spaces stripped) is a plain or scientific number."""
    return strip_spaces(c).rlike(NUMBER_PATTERN)


def parse_money(c: str | Column) -> Column:
    """Text to ``decimal(18,4)``, rounded half away from zero.

    Values with more than 14 integer digits do not fit and give NULL.
    """
    s = strip_spaces(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(MONEY_TYPE)).cast(MONEY_TYPE)


def parse_whole_number(c: str | Column) -> Column:
    """Text to ``bigint``, rounding a fraction half away from zero (2.5 -> 3)."""
    s = strip_spaces(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,0)").try_cast("bigint")).cast(
        "bigint"
    )


def money_parses(c: str | Column) -> Column:
    """True when the text parses as money (number text that fits decimal(18,4))."""
    return is_number_text(c) & parse_money(c).isNotNull()


def whole_number_parses(c: str | Column) -> Column:
    """True when the text parses as a whole number after rounding."""
    return is_number_text(c) & parse_whole_number(c).isNotNull()

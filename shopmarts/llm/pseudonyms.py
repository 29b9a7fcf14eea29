"""Format-preserving pseudonyms for personal data and secrets in texts.

A value is found by its format and checked: card numbers by their check digit,
addresses by their octets, dates by the calendar.  A keyed Feistel network then
permutes the values of that format among themselves.  Digits stay digits,
letters stay letters in their case and punctuation stays in place, and equal
values get equal pseudonyms in every document.  All of it is SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phone numbers without a country code: ten digits in three parts, or an area code with a leading zero.
TEN_DIGITS = r"(?:1[ .-])?(?:\([2-9]\d{2}\)[ -]?[2-9]\d{2}[ .-]|[2-9]\d{2}-[2-9]\d{2}-|[2-9]\d{2}\.[2-9]\d{2}\.|[2-9]\d{2} [2-9]\d{2}-)\d{4}"
LEADING_ZERO = r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])\d{3,4}[ -]?\d{3,4}"
#: Formats by kind, in the order in which they are tried at a place.
FORMATS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}+",
    "phone": r"(?<![\d+])\+\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})[ -]?\d{3,4}[ -]?\d{4}(?!\d)",
    "national phone": rf"(?<![\w+]|\d[./-])(?:{TEN_DIGITS}(?!\d|[.-]\d)|{LEADING_ZERO}(?!\d|[ ./-]\d))",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-]|\.\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7})(?!\d)",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "access key": r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z])(?:password|passwd|secret|token|api_key)\s?[=:]\s?\"?[A-Za-z0-9_/+-]{8,}+",
}
ANY = "|".join(FORMATS.values())
#: A text without any of these characters holds no value.
HINT = r"[@\d=:]"
ROUNDS = 8
#: Dates are permuted among 292 times 250 days from this one on, addresses among all of theirs.
FIRST_DAY, DAYS = "1900-01-01", (292, 250)
ADDRESSES = (1 << 16, 1 << 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def shifted(part: Column, seed: Column) -> Column:
    """Each ASCII letter and digit of ``part`` moved within its kind by bytes of a digest of ``seed``."""

    def move(pad: Column, c: Column, i: Column) -> Column:
        by = F.conv(F.substr(pad, i % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        out = c
        for low, high in ("09", "az", "AZ"):
            size = ord(high) - ord(low) + 1
            out = F.when(c.rlike(f"^[{low}-{high}]$"), F.char((F.ascii(c) - ord(low) + by) % size + ord(low))).otherwise(out)
        return out

    return let(F.sha2(seed, 512), lambda pad: F.array_join(F.transform(F.split(part, ""), lambda c, i: move(pad, c, i)), ""))


def permuted(value: Column, kind: str, key: str) -> Column:
    """``value`` permuted among the strings of its layout.

    Each round shifts one half of the characters by a digest of the other half.
    That can be undone, so different values never get the same result.
    """

    def step(s: Column, number: Column) -> Column:
        half = F.floor(F.length(s) / 2).cast("int")
        left, right = F.substr(s, F.lit(1), half), F.substr(s, half + 1)
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), number, F.length(s))
        return F.when(number % 2 == 0, F.concat(shifted(left, F.concat_ws("|", seed, right)), right)).otherwise(
            F.concat(left, shifted(right, F.concat_ws("|", seed, left)))
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), value, step)


def permuted_number(value: Column, radix: tuple[int, int], kind: str, key: str) -> Column:
    """A whole number permuted among those below ``radix[0] * radix[1]``, in the same way."""

    def digest(number: Column, half: Column) -> Column:
        return F.conv(F.substr(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, half), 256), F.lit(1), F.lit(12)), 16, 10).cast("long")

    def step(s: Column, number: Column) -> Column:
        a, b = s["a"], s["b"]
        even = number % 2 == 0
        return F.struct(
            F.when(even, (a + digest(number, b)) % radix[0]).otherwise(a).alias("a"),
            F.when(even, b).otherwise((b + digest(number, a)) % radix[1]).alias("b"),
        )

    start = F.struct(F.floor(value / radix[1]).cast("long").alias("a"), (value % radix[1]).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["a"] * radix[1] + s["b"])


def weighted_sum(digits: Column, doubled: int) -> Column:
    """The sum by which card numbers are checked; ``doubled`` is 0 or 1, the first place from the right that counts twice."""
    places = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: let(F.coalesce(c.try_cast("int"), F.lit(0)), lambda d: F.when(i % 2 == doubled, F.floor(d * 2 / 10) + d * 2 % 10).otherwise(d)).cast("long"),
    )
    return F.aggregate(places, F.lit(0).cast("long"), lambda s, x: s + x)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def card(value: Column, key: str) -> Column:
    """Another card number with a right check digit."""
    body = F.substr(value, F.lit(1), F.length(value) - 1)
    renewed = let(permuted(body, "card", key), lambda n: F.concat(n, ((10 - weighted_sum(digits_of(n), 0) % 10) % 10).cast("string")))
    return F.when(weighted_sum(digits_of(value), 1) % 10 == 0, renewed).otherwise(value)


def date(value: Column, layout: str, key: str) -> Column:
    """Another date in the same layout."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    renewed = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(day, DAYS, "date", key).cast("int")), layout)
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), renewed).otherwise(value)


def address(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    octets = F.transform(F.split(value, "[.]"), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    renewed = let(
        permuted_number(number, ADDRESSES, "address", key),
        lambda n: F.concat_ws(".", *[F.shiftright(n, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]),
    )
    return F.when(F.forall(octets, lambda x: x < 256), renewed).otherwise(value)


def after(head: str, value: Column, kind: str, key: str) -> Column:
    """``value`` with what follows the pattern ``head`` permuted."""
    return let(F.regexp_extract(value, head, 0), lambda h: F.concat(h, permuted(F.substr(value, F.length(h) + 1), kind, key)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a string in one of the formats; the string itself if it fails its check."""
    name = F.substring_index(value, "@", 1)
    social = ~value.rlike("^(000|666|9)|-00-|0000$")
    return (
        F.when(value.contains("@"), F.concat(permuted(name, "email", key), F.substr(value, F.length(name) + 1)))
        .when(value.startswith("+"), after(r"^\+(?:\d{1,3}(?=[ (-]))?", value, "phone", key))
        .when(value.rlike(f"^(?:{TEN_DIGITS}|{LEADING_ZERO})$"), after(r"^(?:1[ .-]|\(?0)?", value, "phone", key))
        .when(value.startswith("AKIA"), after("^AKIA", value, "access key", key))
        .when(value.rlike("^[a-z]"), after(r"^[a-z_]+\s?[=:]\s?\"?", value, "secret", key))
        .when(value.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), address(value, key))
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), date(value, "yyyy-MM-dd", key))
        .when(value.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), date(value, "dd.MM.yyyy", key))
        .when(value.rlike(r"^\d{2}/\d{2}/\d{4}$"), date(value, "MM/dd/yyyy", key))
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), F.when(social, permuted(value, "social", key)).otherwise(value))
        .otherwise(card(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with personal values in the text replaced, and ``count_col``, their number.

    Numbers that fail their check stay as they are, and so do texts without a
    value.  A phone number without a country code needs separators as in
    ``(212) 555-0100``, ``212-555-0100`` or ``020 7946 0000``; bare digits stay.  Null and empty texts stay null and empty.  Rows and all other
    columns are unchanged; a column already named ``count_col`` is replaced.
    Whoever has ``key`` can undo the permutation, so keep it secret.
    """
    text = F.col(f"`{text_col}`")

    def rebuilt(values: Column) -> Column:
        renewed = F.transform(values, lambda v: pseudonym(v, key))
        return let(
            renewed,
            lambda new: F.struct(
                F.array_join(F.flatten(F.zip_with(F.split(text, ANY, -1), F.concat(new, F.array(F.lit(""))), lambda gap, v: F.array(gap, v))), "").alias("text"),
                F.size(F.filter(F.zip_with(values, new, lambda a, b: a != b), lambda changed: changed)).alias("n"),
            ),
        )

    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    done = F.when(F.size(found) > 0, let(found, rebuilt))
    fields = [f"`{c}`" for c in docs.columns if c != count_col]
    staged = docs.select(*fields, done.alias("__renewed"))
    renewed = F.coalesce(F.col("__renewed.text"), text).alias(text_col)
    return staged.select(*[renewed if c == f"`{text_col}`" else F.col(c) for c in fields], F.coalesce(F.col("__renewed.n"), F.lit(0)).alias(count_col))

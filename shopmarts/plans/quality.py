"""The declared check catalogue, the check suite and landing diagnostics.

The catalogue holds 101 checks: 76 not_null, 16 unique, 5 accepted_values
and 4 relationships over the landing, staging, warehouse and mart tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.functions.parsing import money_parses, whole_number_parses
from shopmarts.operators import checks
from shopmarts.plans.marts import RFM_LABELS
from shopmarts.sources.landing import ts_literal
from shopmarts.sources.schemas import CHANNEL_TYPES, LANDING_COLUMNS, LANDING_KEYS

# Columns declared not NULL, per table.  The first column of each table
# listed in UNIQUE is also declared unique.
NOT_NULL: dict[str, list[str]] = {
    "lnd_orders": ["order_id", "customer_id", "status", "order_date"],
    "lnd_order_items": ["item_id", "order_id", "product_id"],
    "lnd_customers": ["customer_id", "email"],
    "lnd_products": ["product_id", "sku"],
    "lnd_suppliers": ["supplier_id"],
    "stg_orders": ["order_id", "customer_id", "order_status", "order_date", "channel"],
    "stg_order_items": ["item_id", "order_id", "product_id", "quantity", "unit_price"],
    "stg_customers": ["customer_id", "email"],
    "stg_products": ["product_id", "sku"],
    "stg_suppliers": ["supplier_id"],
    "dim_date": ["date_key", "full_date", "year", "quarter", "month", "day_of_week"],
    "dim_channel": ["channel_key", "channel_name", "channel_type"],
    "dim_customer": ["customer_id", "full_name", "email"],
    "dim_product": ["product_id", "sku", "cost_price", "list_price"],
    "fact_order_items": [
        "item_id", "order_id", "customer_id", "product_id", "date_key", "channel_key",
        "order_status", "quantity", "unit_price", "discount_amount", "gross_revenue",
        "net_revenue", "cost_of_goods", "gross_margin",
    ],
    "mart_sales_summary": [
        "date_key", "product_id", "customer_segment", "channel", "total_orders",
        "total_units_sold", "total_gross_revenue", "total_net_revenue", "total_cogs",
        "total_gross_margin",
    ],
    "mart_customer_lifetime": ["customer_id", "total_orders", "total_spend", "rfm_segment"],
    "mart_product_performance": ["product_id", "date_key", "units_sold", "revenue", "rank_in_category"],
}

UNIQUE: dict[str, str] = {
    "lnd_orders": "order_id",
    "lnd_order_items": "item_id",
    "lnd_customers": "customer_id",
    "lnd_products": "product_id",
    "lnd_suppliers": "supplier_id",
    "stg_orders": "order_id",
    "stg_order_items": "item_id",
    "stg_customers": "customer_id",
    "stg_products": "product_id",
    "stg_suppliers": "supplier_id",
    "dim_date": "date_key",
    "dim_channel": "channel_key",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "fact_order_items": "item_id",
    "mart_customer_lifetime": "customer_id",
}

ACCEPTED_VALUES: list[tuple[str, str, list]] = [
    ("dim_date", "quarter", [1, 2, 3, 4]),
    ("dim_date", "month", list(range(1, 13))),
    ("dim_date", "day_of_week", list(range(1, 8))),
    ("dim_channel", "channel_type", list(CHANNEL_TYPES)),
    ("mart_customer_lifetime", "rfm_segment", list(RFM_LABELS)),
]

# (child table, column, parent table, parent column)
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("fact_order_items", "customer_id", "dim_customer", "customer_id"),
    ("fact_order_items", "product_id", "dim_product", "product_id"),
    ("fact_order_items", "date_key", "dim_date", "date_key"),
    ("fact_order_items", "channel_key", "dim_channel", "channel_key"),
]

LANDING_TABLE_NAMES = ["lnd_orders", "lnd_order_items", "lnd_customers", "lnd_products", "lnd_suppliers"]


def check_count() -> int:
    return (
        sum(len(v) for v in NOT_NULL.values()) + len(UNIQUE) + len(ACCEPTED_VALUES) + len(RELATIONSHIPS)
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Run every declared check; one row per check with its failures and status.

    Not-null checks take one aggregate per table.  All unique checks share
    one shuffle, as do all accepted-values checks and all relationship
    checks: each family's columns are stacked as ``(check, value)`` rows and
    grouped or anti-joined together.
    """
    parts = [checks.not_null_summary(tables[t], t, cols) for t, cols in NOT_NULL.items()]
    parts.append(_stacked_unique(tables))
    parts.append(_stacked_accepted(tables))
    parts.append(_stacked_relationships(tables))
    return checks.with_status(_union(parts)).select(
        "table_name", "column_name", "check_name", "failures", "status"
    )


def _catalogue(entries: list[tuple[str, str]], check_name: str, spark) -> DataFrame:
    return spark.createDataFrame(
        [(t, c, check_name) for t, c in entries], "table_name string, column_name string, check_name string"
    )


def _with_zero_failures(found: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per catalogue entry: its failure count, 0 when nothing failed."""
    return catalogue.join(F.broadcast(found), ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "check_name",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


def _stacked(tables: dict[str, DataFrame], entries: list[tuple[str, str]]) -> DataFrame:
    """Non-NULL values of several columns stacked as (table_name, column_name, value)."""
    return _union(
        [
            tables[t].select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
            ).filter(F.col("value").isNotNull())
            for t, c in entries
        ]
    )


def _stacked_unique(tables: dict[str, DataFrame]) -> DataFrame:
    entries = list(UNIQUE.items())
    dup = (
        _stacked(tables, entries)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    spark = next(iter(tables.values())).sparkSession
    return _with_zero_failures(dup, _catalogue(entries, "unique", spark))


def _stacked_accepted(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, c, vals in ACCEPTED_VALUES:
        col = F.col(c)
        parts.append(
            tables[t].filter(col.isNotNull() & ~col.isin(*vals)).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                col.cast("string").alias("value"),
            )
        )
    bad = _union(parts).groupBy("table_name", "column_name").agg(
        F.count_distinct("value").alias("failures")
    )
    spark = next(iter(tables.values())).sparkSession
    return _with_zero_failures(bad, _catalogue([(t, c) for t, c, _ in ACCEPTED_VALUES], "accepted_values", spark))


def _stacked_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    # Counted per value before the join, so that a value held by many rows is one row there.
    children = (
        _stacked(tables, [(ct, c) for ct, c, _, _ in RELATIONSHIPS])
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = _union(
        [
            tables[pt].select(
                F.lit(ct).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(pc).cast("string").alias("value"),
            ).filter(F.col("value").isNotNull())
            for ct, c, pt, pc in RELATIONSHIPS
        ]
    ).distinct()
    orphans = children.join(parents, ["table_name", "column_name", "value"], "left_anti")
    found = orphans.groupBy("table_name", "column_name").agg(F.sum("n").alias("failures"))
    spark = next(iter(tables.values())).sparkSession
    return _with_zero_failures(
        found, _catalogue([(ct, c) for ct, c, _, _ in RELATIONSHIPS], "relationships", spark)
    )


def not_null_violations(landing: dict[str, DataFrame]) -> DataFrame:
    """One row per landing row and declared column that is NULL, from one scan per table."""
    parts = []
    for t in LANDING_TABLE_NAMES:
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in NOT_NULL[t]]), lambda c: c.isNotNull())
        parts.append(
            landing[t].select(F.lit(t).alias("table_name"), F.explode(missing).alias("column_name"), F.col(LANDING_KEYS[t]).alias("row_key"))
        )
    return _union(parts)


def unique_violations(tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Values of each table's key column that occur more than once."""
    parts = []
    for t in names:
        c = UNIQUE[t]
        parts.append(
            checks.duplicate_values(tables[t].select(c), c).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"), "occurrences",
            )
        )
    return _union(parts)


def accepted_values_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, c, vals in ACCEPTED_VALUES:
        parts.append(
            checks.unaccepted_values(tables[t].select(c), c, vals).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"), "occurrences",
            )
        )
    return _union(parts)


def relationship_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for ct, c, pt, pc in RELATIONSHIPS:
        parts.append(
            checks.orphan_rows(tables[ct].select("item_id", c), c, tables[pt], pc).select(
                F.lit(c).alias("column_name"), "item_id", F.col(c).cast("string").alias("value")
            )
        )
    return _union(parts)


# --------------------------------------------------------------- landing health

WARN_AFTER_SECONDS = 24 * 3600
ERROR_AFTER_SECONDS = 48 * 3600


def source_freshness(
    landing: dict[str, DataFrame],
    now: dt.datetime,
    tables: tuple[str, ...] = ("lnd_orders", "lnd_order_items"),
    warn_after: int = WARN_AFTER_SECONDS,
    error_after: int = ERROR_AFTER_SECONDS,
) -> DataFrame:
    """Age of the newest load per table: pass up to warn_after, warn up to error_after."""
    parts = []
    for t in tables:
        parts.append(
            landing[t].agg(F.max("_loaded_at").alias("max_loaded_at")).select(
                F.lit(t).alias("table_name"), "max_loaded_at"
            )
        )
    out = _union(parts)
    micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ts_literal(now))
    age = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return out.withColumn("age_seconds", age).withColumn(
        "status",
        F.when(F.col("age_seconds").isNull(), F.lit("error"))
        .when(F.col("age_seconds") <= warn_after, F.lit("pass"))
        .when(F.col("age_seconds") <= error_after, F.lit("warn"))
        .otherwise(F.lit("error")),
    )


def landing_contract_violations(landing: dict[str, DataFrame]) -> DataFrame:
    """Missing keys and text longer than its declared length, one row per value.

    Each table is scanned once: failing columns of a row are collected into
    an array and exploded, with no shuffle.
    """
    fail_type = "struct<column_name:string,problem:string,length:int>"
    parts = []
    for t in LANDING_TABLE_NAMES:
        key = LANDING_KEYS[t]
        items = [
            F.when(
                F.col(key).isNull(),
                F.struct(F.lit(key).alias("column_name"), F.lit("null_key").alias("problem"),
                         F.lit(None).cast("int").alias("length")),
            ).cast(fail_type)
        ]
        for name, _dtype, limit in LANDING_COLUMNS[t]:
            if limit is None:
                continue
            n = F.char_length(F.col(name))
            items.append(
                F.when(
                    n > limit,
                    F.struct(F.lit(name).alias("column_name"), F.lit("too_long").alias("problem"),
                             n.cast("int").alias("length")),
                ).cast(fail_type)
            )
        failures = F.filter(F.array(*items), lambda x: x.isNotNull())
        parts.append(
            landing[t]
            .select(F.col(key).alias("row_key"), F.explode(failures).alias("f"))
            .select(F.lit(t).alias("table_name"), "row_key", "f.column_name", "f.problem", "f.length")
        )
    return _union(parts)


# Numeric text columns and whether they are money (at most 14 integer digits).
NUMERIC_TEXT: dict[str, list[tuple[str, bool]]] = {
    "lnd_orders": [("total_amount", True)],
    "lnd_order_items": [("quantity", False), ("unit_price", True), ("discount", True)],
    "lnd_products": [("cost_price", True), ("list_price", True)],
}


def unparsed_numbers(landing: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL numeric text that does not parse, exactly as landed."""
    fail_type = "struct<column_name:string,raw_value:string>"
    parts = []
    for t, cols in NUMERIC_TEXT.items():
        items = []
        for c, is_money in cols:
            ok = money_parses(c) if is_money else whole_number_parses(c)
            items.append(
                F.when(
                    F.col(c).isNotNull() & ~ok,
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")),
                ).cast(fail_type)
            )
        failures = F.filter(F.array(*items), lambda x: x.isNotNull())
        parts.append(
            landing[t]
            .select(F.col(LANDING_KEYS[t]).alias("row_key"), F.explode(failures).alias("f"))
            .select(F.lit(t).alias("table_name"), "row_key", "f.column_name", "f.raw_value")
        )
    return _union(parts)


def landing_profile(landing: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values and blank texts for every landing column.

    One aggregation per table computes every column's figures in one pass.
    """
    parts = []
    for t in LANDING_TABLE_NAMES:
        df = landing[t]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            aggs.append(F.count_distinct(c).alias(f"d{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(c.rlike(r"(?U)^\s*\z")).alias(f"b{i}"))
            else:
                aggs.append(F.lit(0).alias(f"b{i}"))
        stats = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"n{i}").cast("bigint").alias("null_count"),
                    F.col(f"d{i}").cast("bigint").alias("distinct_count"),
                    F.col(f"b{i}").cast("bigint").alias("blank_count"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
        parts.append(
            stats.select(F.col("__rows").cast("bigint").alias("row_count"), F.explode(rows).alias("s"))
            .select(
                F.lit(t).alias("table_name"), "s.column_name", "row_count",
                "s.null_count", "s.distinct_count", "s.blank_count",
            )
        )
    return _union(parts)


def current_order_status(lnd_orders: DataFrame) -> DataFrame:
    """Latest landed status per order (NULL load times oldest; ties: greatest status).

    The ordering key holds no NULL fields, so the comparison never depends
    on how NULLs inside a struct are ordered.
    """
    key = F.struct(
        F.col("_loaded_at").isNotNull().alias("has_ts"),
        F.coalesce(F.col("_loaded_at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        F.col("status").isNotNull().alias("has_status"),
        F.coalesce(F.col("status"), F.lit("")).alias("status_text"),
    )
    latest = F.max(key).alias("latest")
    return (
        lnd_orders.groupBy("order_id")
        .agg(latest, F.max("_loaded_at").alias("_loaded_at"), F.count(F.lit(1)).alias("versions"))
        .select(
            "order_id",
            F.when(F.col("latest.has_status"), F.col("latest.status_text")).alias("status"),
            "_loaded_at",
            "versions",
        )
    )


def orphan_order_lines(lnd_order_items: DataFrame, lnd_orders: DataFrame) -> DataFrame:
    """Lines whose order is NULL or unknown: the lines the fact drops."""
    known = lnd_orders.select("order_id").distinct()
    lines = lnd_order_items.select("item_id", "order_id", "product_id", "_loaded_at")
    return lines.join(known, "order_id", "left_anti").select(
        "item_id", "order_id", "product_id", "_loaded_at",
        F.when(F.col("order_id").isNull(), F.lit("null_order")).otherwise(F.lit("unknown_order")).alias("reason"),
    )


def late_arriving_lines(lnd_order_items: DataFrame, lnd_orders: DataFrame) -> DataFrame:
    """Lines that landed before the first landing of their order header."""
    first_header = lnd_orders.groupBy("order_id").agg(F.min("_loaded_at").alias("header_loaded_at"))
    lines = lnd_order_items.filter(
        F.col("order_id").isNotNull() & F.col("_loaded_at").isNotNull()
    ).select("item_id", "order_id", F.col("_loaded_at").alias("line_loaded_at"))
    joined = lines.join(first_header, "order_id", "inner").filter(
        F.col("line_loaded_at") < F.col("header_loaded_at")
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("line_loaded_at"), F.col("header_loaded_at"))
    return joined.select(
        "item_id", "order_id", "line_loaded_at", "header_loaded_at",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )

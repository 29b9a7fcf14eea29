"""Declared schemas of the landing layer and the channel seed.

Landing tables keep every business value as text so that a malformed
extract never fails a load; typing happens in the staging layer.  Each
landing table ends with the audit columns ``_loaded_at`` and ``_source``
(``lnd_orders`` additionally carries ``order_discount`` after them).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
DBL = T.DoubleType()


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Column order, type and declared maximum text length of each landing table.
LANDING_COLUMNS: dict[str, list[tuple[str, T.DataType, int | None]]] = {
    "lnd_orders": [
        ("order_id", S, 36),
        ("customer_id", S, 36),
        ("status", S, 50),
        ("total_amount", S, 50),
        ("order_ts", TS, None),
        ("order_date", D, None),
        ("channel", S, 50),
        ("_loaded_at", TS, None),
        ("_source", S, 100),
        ("order_discount", DBL, None),
    ],
    "lnd_order_items": [
        ("item_id", S, 36),
        ("order_id", S, 36),
        ("product_id", S, 36),
        ("quantity", S, 20),
        ("unit_price", S, 50),
        ("discount", S, 50),
        ("_loaded_at", TS, None),
        ("_source", S, 100),
    ],
    "lnd_customers": [
        ("customer_id", S, 36),
        ("first_name", S, 100),
        ("last_name", S, 100),
        ("email", S, 255),
        ("segment", S, 50),
        ("country", S, 100),
        ("city", S, 100),
        ("signup_date", D, None),
        ("_loaded_at", TS, None),
        ("_source", S, 100),
    ],
    "lnd_products": [
        ("product_id", S, 36),
        ("sku", S, 100),
        ("name", S, 255),
        ("category", S, 100),
        ("sub_category", S, 100),
        ("cost_price", S, 50),
        ("list_price", S, 50),
        ("supplier_id", S, 36),
        ("_loaded_at", TS, None),
        ("_source", S, 100),
    ],
    "lnd_suppliers": [
        ("supplier_id", S, 36),
        ("name", S, 255),
        ("country", S, 100),
        ("contact_email", S, 255),
        ("_loaded_at", TS, None),
        ("_source", S, 100),
    ],
}

LANDING_TABLES: tuple[str, ...] = tuple(LANDING_COLUMNS)

LANDING_SCHEMAS: dict[str, T.StructType] = {
    t: _schema([(n, dt) for n, dt, _ in cols]) for t, cols in LANDING_COLUMNS.items()
}

# The key of each landing table is its first column.
LANDING_KEYS: dict[str, str] = {t: cols[0][0] for t, cols in LANDING_COLUMNS.items()}

# Default `_source` tag of each landing table: the system that normally feeds it.
DEFAULT_SOURCES: dict[str, str] = {
    "lnd_orders": "oms_api",
    "lnd_order_items": "oms_api",
    "lnd_customers": "crm_api",
    "lnd_products": "pim_api",
    "lnd_suppliers": "erp_api",
}

CHANNEL_TABLE = "channel_lookup"
CHANNEL_SCHEMA = _schema([("channel_key", S), ("channel_name", S), ("channel_type", S)])

# Accepted sales-channel types.
CHANNEL_TYPES: tuple[str, ...] = ("digital", "physical", "third_party")

ALL_INPUT_TABLES: tuple[str, ...] = LANDING_TABLES + (CHANNEL_TABLE,)

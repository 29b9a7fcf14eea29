"""Staging layer: one typed, renamed row per landed row.

Staging never drops, merges or de-duplicates rows; repeated rows and keys
from re-sent extracts flow through unchanged.  Every step is a narrow
projection, so it fuses into the scan's whole-stage codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.parsing import parse_money, parse_whole_number


def stage_orders(lnd_orders: DataFrame) -> DataFrame:
    """Order headers: status renamed, total parsed as money, missing discount set to 0."""
    return lnd_orders.select(
        "order_id",
        "customer_id",
        F.col("status").alias("order_status"),
        parse_money("total_amount").alias("total_amount"),
        "order_ts",
        "order_date",
        "channel",
        F.coalesce(F.col("order_discount"), F.lit(0.0)).alias("order_discount"),
        "_loaded_at",
        "_source",
    )


def stage_order_items(lnd_order_items: DataFrame) -> DataFrame:
    """Order lines: quantity rounded to a whole number, price and line discount as money."""
    return lnd_order_items.select(
        "item_id",
        "order_id",
        "product_id",
        parse_whole_number("quantity").alias("quantity"),
        parse_money("unit_price").alias("unit_price"),
        parse_money("discount").alias("discount_amount"),
        "_loaded_at",
        "_source",
    )


def stage_customers(lnd_customers: DataFrame) -> DataFrame:
    """Customers: full name built from both names (NULL if either is), email lower-cased."""
    full_name = F.trim(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
    return lnd_customers.select(
        "customer_id",
        "first_name",
        "last_name",
        full_name.alias("full_name"),
        F.lower("email").alias("email"),
        "segment",
        "country",
        "city",
        "signup_date",
        "_loaded_at",
        "_source",
    )


def stage_products(lnd_products: DataFrame) -> DataFrame:
    """Products: name renamed, cost and list prices parsed as money."""
    return lnd_products.select(
        "product_id",
        "sku",
        F.col("name").alias("product_name"),
        "category",
        "sub_category",
        parse_money("cost_price").alias("cost_price"),
        parse_money("list_price").alias("list_price"),
        "supplier_id",
        "_loaded_at",
        "_source",
    )


def stage_suppliers(lnd_suppliers: DataFrame) -> DataFrame:
    """Suppliers: columns renamed, contact email lower-cased."""
    return lnd_suppliers.select(
        "supplier_id",
        F.col("name").alias("supplier_name"),
        F.col("country").alias("supplier_country"),
        F.lower("contact_email").alias("contact_email"),
        "_loaded_at",
        "_source",
    )

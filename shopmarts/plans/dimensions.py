"""Dimensions: calendar, channel, customer and product.

Dimensions are rebuilt in full on every run and keep no history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions.calendar import CALENDAR_END, CALENDAR_START, date_key, iso_weekday
from shopmarts.sources.landing import ts_literal


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` up to, but not including, ``end`` (column ``date_day``)."""
    days = (end - start).days
    return spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def build_dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """The calendar: ISO weekday (Monday = 1), ISO week, full month and short day names."""
    d = F.col("date_day")
    dow = iso_weekday(d)
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        dow.isin(6, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def build_dim_channel(channel_lookup: DataFrame) -> DataFrame:
    """The channel dimension: the seed's three columns, copied exactly."""
    return channel_lookup.select("channel_key", "channel_name", "channel_type")


def build_dim_customer(stg_customers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return stg_customers.select(
        "customer_id",
        "full_name",
        "email",
        "segment",
        "country",
        "city",
        "signup_date",
        F.lit(True).alias("is_active"),
        ts_literal(run_ts).alias("_updated_at"),
    )


def build_dim_product(
    stg_products: DataFrame, stg_suppliers: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Products with their supplier's name; repeated supplier rows repeat the product.

    Suppliers are a small master table, but nothing bounds them, so the join
    is left to the planner (broadcast when its runtime size allows).
    """
    suppliers = stg_suppliers.select("supplier_id", "supplier_name")
    joined = stg_products.join(suppliers, "supplier_id", "left")
    return joined.select(
        "product_id",
        "sku",
        F.col("product_name").alias("name"),
        "category",
        "sub_category",
        "cost_price",
        "list_price",
        "supplier_name",
        F.lit(True).alias("is_active"),
        ts_literal(run_ts).alias("_updated_at"),
    )

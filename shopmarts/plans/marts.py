"""The three reporting marts built on the order-line fact.

* sales summary: day x product x customer segment x channel,
* customer lifetime: one row per customer with an RFM segment,
* product performance: day x product, ranked by revenue within category.

Sums skip NULLs (a group of only NULLs gives NULL) and are never derived
from one another.  Distinct order counts are exact.  Ratios are exact
decimals rounded half away from zero to six places.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions.calendar import key_to_date
from shopmarts.functions.ratios import safe_ratio
from shopmarts.sources.landing import date_literal, ts_literal

AMOUNT_TYPE = "decimal(38,4)"

SALES_GRAIN = ["date_key", "product_id", "customer_segment", "channel"]
PRODUCT_GRAIN = ["product_id", "date_key", "product_name", "category", "sub_category"]

SALES_SUMMARY_COLUMNS = SALES_GRAIN + [
    "total_orders",
    "total_units_sold",
    "total_gross_revenue",
    "total_net_revenue",
    "total_cogs",
    "total_gross_margin",
    "margin_pct",
    "avg_order_value",
    "_refreshed_at",
]

PRODUCT_PERFORMANCE_COLUMNS = PRODUCT_GRAIN + [
    "units_sold",
    "revenue",
    "cogs",
    "gross_margin",
    "margin_pct",
    "rank_in_category",
    "_refreshed_at",
]

CUSTOMER_LIFETIME_COLUMNS = [
    "customer_id",
    "full_name",
    "segment",
    "country",
    "total_orders",
    "total_units",
    "total_spend",
    "avg_order_value",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
    "rfm_segment",
    "_refreshed_at",
]


def _sum(c: str) -> Column:
    return F.sum(c).cast(AMOUNT_TYPE)


# ------------------------------------------------------------------ sales summary


def customer_segments(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("customer_id", F.col("segment").alias("customer_segment"))


def sales_summary(
    fact: DataFrame,
    dim_customer: DataFrame,
    run_ts: dt.datetime,
) -> DataFrame:
    """Daily sales by product, customer segment and channel.

    Each fact row takes the segment of every customer row with its id
    (none: NULL), so repeated customers repeat fact rows.
    """
    rows = fact.join(customer_segments(dim_customer), "customer_id", "left")
    # Gathered by group at once, rows need no other shuffle to count their orders.
    return segment_sales(rows.repartition("date_key", "product_id", "customer_segment", "channel_key"), run_ts)


def segment_sales(fact: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The sales summary of fact rows that have their ``customer_segment``."""
    rows = fact.withColumnRenamed("channel_key", "channel")
    totals = rows.groupBy(*SALES_GRAIN).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        _sum("gross_revenue").alias("total_gross_revenue"),
        _sum("net_revenue").alias("total_net_revenue"),
        _sum("cost_of_goods").alias("total_cogs"),
        _sum("gross_margin").alias("total_gross_margin"),
    )
    return totals.select(
        *SALES_GRAIN,
        "total_orders",
        "total_units_sold",
        "total_gross_revenue",
        "total_net_revenue",
        "total_cogs",
        "total_gross_margin",
        safe_ratio(F.col("total_gross_margin"), F.col("total_net_revenue")).alias("margin_pct"),
        safe_ratio(F.col("total_net_revenue"), F.col("total_orders")).alias("avg_order_value"),
        ts_literal(run_ts).alias("_refreshed_at"),
    )


# -------------------------------------------------------------- customer lifetime

RFM_LABELS = ("Champions", "Loyal", "At Risk", "Lost")


def rfm_label(
    days: Column,
    orders: Column,
    spend: Column,
    champion_days: int = 30,
    champion_orders: int = 5,
    champion_spend: float = 500,
    loyal_days: int = 90,
    loyal_orders: int = 3,
    at_risk_days: int = 180,
) -> Column:
    """First matching rule wins; bounds are inclusive; NULL recency is ``Lost``."""
    champions = (days <= champion_days) & (orders >= champion_orders) & (spend >= champion_spend)
    return (
        F.when(champions, F.lit("Champions"))
        .when((days <= loyal_days) & (orders >= loyal_orders), F.lit("Loyal"))
        .when(days <= at_risk_days, F.lit("At Risk"))
        .otherwise(F.lit("Lost"))
    )


def customer_totals(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer (NULL is one group): orders, units, spend, first/last order and recency."""
    totals = fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        _sum("net_revenue").alias("total_spend"),
        F.min("date_key").alias("first_key"),
        F.max("date_key").alias("last_key"),
    )
    return with_recency(totals, as_of)


def with_recency(totals: DataFrame, as_of: dt.date) -> DataFrame:
    """Order dates and averages for totals that have the keys of the first and last order day."""
    last = key_to_date(F.col("last_key"))
    return totals.select(
        "customer_id",
        "total_orders",
        "total_units",
        "total_spend",
        safe_ratio(F.col("total_spend"), F.col("total_orders")).alias("avg_order_value"),
        key_to_date(F.col("first_key")).alias("first_order_date"),
        last.alias("last_order_date"),
        F.datediff(date_literal(as_of), last).alias("days_since_last_order"),
    )


def rfm_segments(fact: DataFrame, as_of: dt.date, **thresholds) -> DataFrame:
    """Recency, frequency and spend per customer with its RFM label."""
    t = customer_totals(fact, as_of)
    return t.select(
        "customer_id",
        "days_since_last_order",
        "total_orders",
        "total_spend",
        rfm_label(
            F.col("days_since_last_order"), F.col("total_orders"), F.col("total_spend"), **thresholds
        ).alias("rfm_segment"),
    )


def customer_lifetime(
    fact: DataFrame,
    dim_customer: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    **thresholds,
) -> DataFrame:
    """Lifetime value per customer; aggregated first, then joined to customer attributes."""
    return lifetime_of(customer_totals(fact, as_of), dim_customer, run_ts, **thresholds)


def lifetime_of(totals: DataFrame, dim_customer: DataFrame, run_ts: dt.datetime, **thresholds) -> DataFrame:
    """The customer lifetime mart from totals with recency."""
    t = totals.withColumn(
        "rfm_segment",
        rfm_label(
            F.col("days_since_last_order"), F.col("total_orders"), F.col("total_spend"), **thresholds
        ),
    )
    attrs = dim_customer.select("customer_id", "full_name", "segment", "country")
    joined = t.join(attrs, "customer_id", "left")
    return joined.select(
        *CUSTOMER_LIFETIME_COLUMNS[:-1], ts_literal(run_ts).alias("_refreshed_at")
    )


# ------------------------------------------------------------ product performance


def rank_window() -> Window:
    """Rank within day and category: revenue high to low (NULL first), then the grain."""
    return Window.partitionBy("date_key", "category").orderBy(
        F.col("revenue").desc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(),
        F.col("sub_category").asc_nulls_first(),
    )


def product_day_totals(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    attrs = dim_product.select(
        "product_id", F.col("name").alias("product_name"), "category", "sub_category"
    )
    rows = fact.select(
        "product_id", "date_key", "quantity", "net_revenue", "cost_of_goods", "gross_margin"
    ).join(attrs, "product_id", "left")
    return rows.groupBy(*PRODUCT_GRAIN).agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        _sum("net_revenue").alias("revenue"),
        _sum("cost_of_goods").alias("cogs"),
        _sum("gross_margin").alias("gross_margin"),
    )


def product_performance(
    fact: DataFrame,
    dim_product: DataFrame,
    run_ts: dt.datetime,
) -> DataFrame:
    """Daily product totals with the product's revenue rank in its category and day."""
    totals = product_day_totals(fact, dim_product)
    return totals.select(
        *PRODUCT_GRAIN,
        "units_sold",
        "revenue",
        "cogs",
        "gross_margin",
        safe_ratio(F.col("gross_margin"), F.col("revenue")).alias("margin_pct"),
        F.row_number().over(rank_window()).alias("rank_in_category"),
        ts_literal(run_ts).alias("_refreshed_at"),
    )


def rank_in_category(product_performance_mart: DataFrame) -> DataFrame:
    return product_performance_mart.select(*PRODUCT_GRAIN, "revenue", "rank_in_category")


def top_products_per_category(product_performance_mart: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` rows of the daily ranking in each day and category."""
    return rank_in_category(product_performance_mart).filter(F.col("rank_in_category") <= k)

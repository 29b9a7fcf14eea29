"""Lazy construction of every staging, dimension, fact and mart table.

:func:`build_all` returns the 13 tables as DataFrames without running
anything; the pipeline decides what to write and in which order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopmarts.plans import dimensions, facts, marts, staging
from shopmarts.sources.landing import Landing

DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, 12, 0, 0)
DEFAULT_AS_OF = dt.date(2026, 7, 1)

STAGING_TABLES = ("stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_suppliers")
DIMENSION_TABLES = ("dim_date", "dim_channel", "dim_customer", "dim_product")
FACT_TABLE = "fact_order_items"
MART_TABLES = ("mart_sales_summary", "mart_customer_lifetime", "mart_product_performance")
ALL_TABLES = STAGING_TABLES + DIMENSION_TABLES + (FACT_TABLE,) + MART_TABLES


@dataclass(frozen=True)
class RunParams:
    run_ts: dt.datetime = DEFAULT_RUN_TS
    as_of: dt.date | None = None

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of or self.run_ts.date()


def build_staging(landing: Landing) -> dict[str, DataFrame]:
    return {
        "stg_orders": staging.stage_orders(landing.orders),
        "stg_order_items": staging.stage_order_items(landing.order_items),
        "stg_customers": staging.stage_customers(landing.customers),
        "stg_products": staging.stage_products(landing.products),
        "stg_suppliers": staging.stage_suppliers(landing.suppliers),
    }


def build_dimensions(
    spark: SparkSession, stg: dict[str, DataFrame], landing: Landing, run_ts: dt.datetime
) -> dict[str, DataFrame]:
    return {
        "dim_date": dimensions.build_dim_date(spark),
        "dim_channel": dimensions.build_dim_channel(landing.channels),
        "dim_customer": dimensions.build_dim_customer(stg["stg_customers"], run_ts),
        "dim_product": dimensions.build_dim_product(
            stg["stg_products"], stg["stg_suppliers"], run_ts
        ),
    }


def build_fact(tables: dict[str, DataFrame], segments: DataFrame | None = None) -> DataFrame:
    return facts.build_fact(tables["stg_order_items"], tables["stg_orders"], tables["dim_product"], segments=segments)


def build_segment_fact(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact with the segment of each row's customer, as the sales summary takes it."""
    return build_fact(tables, marts.customer_segments(tables["dim_customer"]))


def build_marts(
    fact: DataFrame, tables: dict[str, DataFrame], params: RunParams
) -> dict[str, DataFrame]:
    return {
        "mart_sales_summary": marts.sales_summary(fact, tables["dim_customer"], params.run_ts),
        "mart_customer_lifetime": marts.customer_lifetime(
            fact, tables["dim_customer"], params.as_of_date, params.run_ts
        ),
        "mart_product_performance": marts.product_performance(
            fact, tables["dim_product"], params.run_ts
        ),
    }


def build_all(spark: SparkSession, landing: Landing, params: RunParams = RunParams()) -> dict:
    """All 13 tables, lazily, from one landing snapshot."""
    tables: dict[str, DataFrame] = {}
    tables.update(build_staging(landing))
    tables.update(build_dimensions(spark, tables, landing, params.run_ts))
    tables["fact_order_items"] = build_fact(tables)
    tables.update(build_marts(tables["fact_order_items"], tables, params))
    tables["mart_sales_summary"] = marts.segment_sales(build_segment_fact(tables), params.run_ts)
    return tables

"""Staging, dimension, fact, mart and report jobs against their reference SQL."""

from collections import Counter

import pytest

from shopmarts import jobs
from shopmarts.plans.sql import reference_sql

CORE = [
    "stg_orders",
    "stg_order_items",
    "stg_customers",
    "stg_products",
    "stg_suppliers",
    "dim_channel",
    "dim_customer",
    "dim_product",
    "fact_order_items",
    "mart_sales_summary",
    "mart_customer_lifetime",
    "mart_product_performance",
    "rfm_segments",
    "rank_in_category",
    "top_products_per_category",
    "daily_kpis",
    "monthly_category_sales",
    "supplier_sales",
    "sales_by_channel_type",
    "rfm_segment_summary",
    "first_order_cohorts",
    "dim_date",
    "seed_load",
    "check_not_null",
    "check_unique",
    "source_freshness",
    "landing_contract_check",
    "quarantine_unparsed_numbers",
    "landing_profile",
    "current_order_status",
    "orphan_order_lines",
    "late_arriving_lines",
    "high_water_filter",
    "upsert_single_key",
    "check_relationships",
    "check_accepted_values",
    "deduplicated_fact_order_items",
    "dim_product_history",
    "dim_customer_history",
    "fact_cost_at_sale",
    "distinct_orders_rollup",
    "customer_account_groups",
    "products_bought_together",
    "returns_and_cancellations",
]


def test_check_suite_catalogue_and_failures(spark, odd):
    from shopmarts.plans.quality import check_count

    rows = jobs.check_suite(spark, odd).collect()
    assert len(rows) == check_count() == 101
    kinds = {}
    for r in rows:
        kinds.setdefault(r["check_name"], []).append(r)
    assert {k: len(v) for k, v in kinds.items()} == {
        "not_null": 76, "unique": 16, "accepted_values": 5, "relationships": 4,
    }
    # The odd tables break every kind of check at least once.
    for k, v in kinds.items():
        assert any(r["status"] == "fail" and r["failures"] > 0 for r in v), k
    assert all((r["status"] == "pass") == (r["failures"] == 0) for r in rows)


def test_every_failure_count_equals_a_count_by_hand(spark, odd):
    from shopmarts.plans import quality

    tables = {**jobs._landing_tables(spark, odd), **jobs._built_tables(spark, odd)}
    rows = {}
    for name in quality.NOT_NULL | quality.UNIQUE:
        rows[name] = [{k.lower(): v for k, v in r.asDict().items()} for r in tables[name].collect()]

    def values(table, column):
        return [r[column.lower()] for r in rows[table] if r[column.lower()] is not None]

    expected = {}
    for table, columns in quality.NOT_NULL.items():
        for c in columns:
            expected[table, c.lower(), "not_null"] = len(rows[table]) - len(values(table, c))
    for table, c in quality.UNIQUE.items():
        expected[table, c, "unique"] = sum(n > 1 for n in Counter(values(table, c)).values())
    for table, c, accepted in quality.ACCEPTED_VALUES:
        expected[table, c, "accepted_values"] = len(set(values(table, c)) - set(accepted))
    for table, c, parent, key in quality.RELATIONSHIPS:
        known = set(values(parent, key))
        expected[table, c, "relationships"] = sum(v not in known for v in values(table, c))
    found = {(r.table_name, r.column_name, r.check_name): r.failures for r in quality.check_suite(tables).collect()}
    assert found == expected

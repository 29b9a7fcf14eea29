"""Catch-up replay, surrogate keys, sketches and parsing rules on small built rows."""

import collections
import datetime as dt
import decimal
import math

from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.functions.parsing import parse_money, parse_whole_number
from shopmarts.plans import marts
from shopmarts.sources.landing import Landing, with_landing_defaults
from shopmarts.sources.schemas import CHANNEL_SCHEMA, LANDING_SCHEMAS

T = dt.datetime


def _landing(spark):
    """A four-day history with a late header, a re-sent line, a load time equal to
    the mark, an unknown order, a NULL load time, a re-priced product and a
    repeated supplier.  All values are made up for the test."""
    orders = [
        ("o1", "c1", "completed", "10", T(2024, 1, 1, 9), dt.date(2024, 1, 1), "web", T(2024, 1, 1, 9), "oms_api", 0.0),
        ("o2", "c2", "pending", "5", T(2024, 1, 1, 9), dt.date(2024, 1, 1), "app", T(2024, 1, 3, 8), "oms_api", 0.0),
        ("o2", "c2", "shipped", "5", T(2024, 1, 1, 9), dt.date(2024, 1, 1), "app", T(2024, 1, 4, 8), "oms_replay", 0.0),
        ("o3", "c1", "completed", "7", T(2024, 1, 2, 9), dt.date(2024, 1, 2), "web", T(2024, 1, 2, 9), "oms_api", 0.0),
        ("o4", None, "completed", "7", T(2024, 1, 2, 9), None, "web", None, "oms_api", 0.0),
    ]
    items = [
        ("i1", "o1", "p1", "2", "10", "1", T(2024, 1, 1, 10), "oms_api"),
        ("i2", "o2", "p2", "1", "5", "0", T(2024, 1, 1, 11), "oms_api"),
        ("i3", "o3", "p1", "3", "10", "0", T(2024, 1, 2, 10), "oms_api"),
        ("i1", "o1", "p1", "4", "10", "1", T(2024, 1, 2, 12), "oms_replay"),
        ("i4", "o3", "p2", "1", "5", "0", T(2024, 1, 2, 12), "oms_api"),
        ("i5", "o9", "p1", "1", "10", "0", T(2024, 1, 3, 10), "oms_api"),
        ("i6", "o1", "p1", "1", "10", None, None, "oms_api"),
        ("i7", "o4", "p1", "1", "10", "0", T(2024, 1, 4, 10), "oms_api"),
        ("i8", "o3", "p2", "2.5", "5", "0", T(2024, 1, 4, 11), "oms_api"),
    ]
    customers = [("c1", "Ada", "Lane", "A@x.io", "consumer", "NL", "Delft", dt.date(2023, 1, 1), T(2024, 1, 1), "crm_api")]
    products = [
        ("p1", "S1", "Widget", "Tools", "Hand", "4", "10", "s1", T(2024, 1, 1), "pim_api"),
        ("p1", "S1", "Widget", "Tools", "Hand", "5", "10", "s1", T(2024, 1, 3), "pim_bulk"),
        ("p2", "S2", "Gadget", "Toys", "Small", "2", "5", "s2", T(2024, 1, 2), "pim_api"),
    ]
    suppliers = [
        ("s1", "Acme", "NL", "a@acme.io", T(2024, 1, 1), "erp_api"),
        ("s1", "Acme", "DE", "b@acme.io", T(2024, 1, 2), "erp_backfill"),
    ]
    channels = [("web", "Website", "digital"), ("app", "App", "digital")]
    mk = lambda rows, t: spark.createDataFrame(rows, LANDING_SCHEMAS[t])
    return Landing(
        mk(orders, "lnd_orders"), mk(items, "lnd_order_items"), mk(customers, "lnd_customers"),
        mk(products, "lnd_products"), mk(suppliers, "lnd_suppliers"),
        spark.createDataFrame(channels, CHANNEL_SCHEMA),
    )


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_fact_surrogate_key_covers_every_row(spark, sf001):
    out = jobs.fact_surrogate_key(spark, sf001)
    n = out.count()
    agg = out.agg(F.min("order_item_sk"), F.max("order_item_sk"), F.count_distinct("order_item_sk")).first()
    assert (agg[0], agg[1], agg[2]) == (1, n, n)


def test_approximate_distinct_counts_within_five_percent(spark, odd):
    fact = jobs.fact_order_items(spark, odd)
    exact = fact.groupBy("date_key").agg(
        F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c")
    )
    approx = jobs.approx_daily_distinct_counts(spark, odd)
    rows = exact.join(approx, exact["date_key"].eqNullSafe(approx["date_key"])).collect()
    assert len(rows) == exact.count()
    for r in rows:
        for e, a in ((r["o"], r["approx_orders"]), (r["c"], r["approx_customers"])):
            assert (a == 0) if e == 0 else abs(a - e) <= 0.05 * e


def test_order_value_quantiles_within_one_percent_of_rank(spark, odd):
    fact = jobs.fact_order_items(spark, odd)
    values = {}
    for r in fact.groupBy("channel_key", "order_id").agg(F.sum("net_revenue").alias("v")).collect():
        if r["v"] is not None:
            values.setdefault(r["channel_key"], []).append(float(r["v"]))
    for r in jobs.approx_order_value_quantiles(spark, odd).collect():
        vs = sorted(values[r["channel_key"]])
        assert r["orders"] == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vs) + 1


def test_heavy_hitters_are_exactly_the_products_over_one_percent(spark, odd):
    fact = jobs.fact_order_items(spark, odd)
    n = fact.count()
    counts = {r["product_id"]: r["count"] for r in fact.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["approx_lines"] for r in jobs.heavy_hitter_products(spark, odd).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(counts[p] - v) <= 0.001 * n for p, v in got.items())


def test_text_parsing_rules(spark):
    texts = ["2.5", "-2.5", "2.4", " 7 ", "1e2", "1.23455", "", "abc", "$5", "1,000", "NaN", None,
             "123456789012345", "\t7"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", parse_money("s").alias("m"), parse_whole_number("s").alias("q")
    ).collect()
    got = {r["s"]: (r["m"], r["q"]) for r in rows}
    D = decimal.Decimal
    assert got["2.5"] == (D("2.5000"), 3) and got["-2.5"] == (D("-2.5000"), -3)
    assert got["2.4"] == (D("2.4000"), 2) and got[" 7 "] == (D("7.0000"), 7)
    assert got["1e2"] == (D("100.0000"), 100) and got["1.23455"] == (D("1.2346"), 1)
    for bad in ("", "abc", "$5", "1,000", "NaN", None, "\t7"):
        assert got[bad] == (None, None)
    assert got["123456789012345"] == (None, 123456789012345)


def test_rfm_boundaries(spark):
    cases = [
        (30, 5, "500", "Champions"), (-1, 5, "500", "Champions"), (31, 5, "500", "Loyal"),
        (30, 4, "500", "Loyal"), (30, 5, "499.9999", "Loyal"), (30, 5, None, "Loyal"),
        (90, 3, "0", "Loyal"), (91, 3, "0", "At Risk"), (90, 2, "0", "At Risk"),
        (180, 1, "0", "At Risk"), (181, 9, "9000", "Lost"), (None, 9, "9000", "Lost"),
    ]
    df = spark.createDataFrame(
        [(d, o, s, e) for d, o, s, e in cases], "d int, o bigint, s string, expected string"
    ).withColumn("s", F.col("s").cast("decimal(38,4)"))
    out = df.select("expected", marts.rfm_label(F.col("d"), F.col("o"), F.col("s")).alias("got")).collect()
    assert all(r["expected"] == r["got"] for r in out)


def test_ingest_defaults_never_overwrite_present_columns(spark):
    run_ts = T(2026, 7, 1, 12)
    extract = spark.createDataFrame(
        [("o1", None), ("o2", "oms_replay")], "order_id string, _source string"
    )
    out = with_landing_defaults(extract, "lnd_orders", run_ts).collect()
    assert [r["_source"] for r in out] == [None, "oms_replay"]
    assert all(r["_loaded_at"] == run_ts and r["order_discount"] == 0.0 for r in out)
    assert len(out[0]) == 10

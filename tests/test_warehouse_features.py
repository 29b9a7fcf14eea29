"""Versions, costs at sale, account groups, baskets, fact repair and declared tables, on small built rows."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.operators.upsert import upsert
from shopmarts.plans import affinity, build, marts
from shopmarts.session import new_work_dir
from shopmarts.sources.landing import read_landing
from shopmarts.sources.schemas import CHANNEL_SCHEMA, LANDING_SCHEMAS
from shopmarts.sources.store import TableStore


def day(n):
    return dt.datetime(2025, 1, n)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def products(spark, landed):
    """Landed products of one category, given as id, cost price as text and landing day."""
    rows_ = [(p, "s", "n", "c", "d", cost, "9", "x", loaded, "pim") for p, cost, loaded in landed]
    names = "product_id, sku, name, category, sub_category, cost_price, list_price, supplier_id".split(", ")
    return spark.createDataFrame(rows_, ", ".join(f"{n} string" for n in names) + ", _loaded_at timestamp_ntz, _source string")


def test_a_chain_of_accounts_is_one_group(spark):
    chain = [(f"c{i:04d}", f"mail{k}") for i in range(1000) for k in (i, i + 1)]
    random.Random(1).shuffle(chain)
    others = [("x1", None), ("x2", None), ("x3", ""), ("x4", ""), ("x5", "own"), ("x5", "own"), (None, "own")]
    got = {r.customer_id: (r.group_id, r.group_size) for r in affinity.account_groups(spark.createDataFrame(chain + others, "customer_id string, email string")).collect()}
    assert got == {f"c{i:04d}": ("c0000", 1000) for i in range(1000)} | {f"x{i}": (f"x{i}", 1) for i in range(1, 6)}


def test_pairs_equal_a_count_by_hand(spark):
    rng = random.Random(2)
    sold = [(f"o{rng.randint(0, 60)}", rng.choice(["best", *"abcdefgh"])) for _ in range(300)] + [("big", f"p{i}") for i in range(40)]
    sold += [(None, "a"), ("o1", None), *sold[:50]]
    baskets = defaultdict(set)
    for order, product in sold:
        if order and product:
            baskets[order].add(product)
    alone = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    got = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, round(r.lift, 9)) for r in affinity.bought_together(spark.createDataFrame(sold, "order_id string, product_id string")).collect()}
    assert got == {(a, b): (n, alone[a], alone[b], round(n * len(baskets) / (alone[a] * alone[b]), 9)) for (a, b), n in pairs.items()}


def test_stored_customer_totals_give_the_mart_of_the_whole_fact(spark, odd):
    params = jobs.DEFAULT_PARAMS
    customers = jobs._warehouse(spark, odd)["dim_customer"]
    whole = marts.customer_lifetime(jobs.fact_incremental(spark, odd), customers, params.as_of_date, params.run_ts)
    assert rows(jobs.customer_lifetime_incremental(spark, odd)) == rows(whole)


def small_landing(spark):
    """A folder of landing tables with repeated, unknown and missing orders, customers and products."""
    early, late, placed = dt.datetime(2025, 3, 1), dt.datetime(2025, 8, 1), dt.datetime(2025, 2, 1)
    orders = [("o1", "ann"), ("o1", "ann"), ("o2", "bob"), ("o3", None), ("o4", "eve")]
    lines = [("o1", "p", "1", early), ("o1", "p", "2", late), ("o1", "q", "3", late), ("o2", "p", "x", early), ("o2", None, "1", late), ("o3", "?", "4", early), ("o4", "q", "5", early), ("o5", "p", "6", late), (None, "p", "7", None), ("o4", "p", "8", None)]
    tables = {
        "lnd_orders": [(o, c, "paid", "9", placed, placed.date(), "web", early, "s", None) for o, c in orders],
        "lnd_order_items": [(str(i), o, p, n, "10", "1", at, "s") for i, (o, p, n, at) in enumerate(lines)],
        "lnd_customers": [(c, "n", "n", "e", segment, "x", "y", placed.date(), early, "s") for c, segment in [("ann", "gold"), ("ann", "new"), ("bob", None)]],
        "lnd_products": [(p, "s", "n", "c", "d", cost, "9", "x", early, "s") for p, cost in [("p", "3"), ("q", "4"), ("q", "5")]],
        "lnd_suppliers": [("x", "n", "c", "e", early, "s")],
    }
    folder = new_work_dir(spark, "small-landing")
    for name, some in tables.items():
        spark.createDataFrame(some, LANDING_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("web", "Web", "digital")], CHANNEL_SCHEMA).write.parquet(f"{folder}/channel_lookup.parquet")
    return folder


def test_the_sales_summary_shuffles_lines_by_product_order_and_result_only(spark):
    tables = build.build_all(spark, read_landing(spark, small_landing(spark)), jobs.DEFAULT_PARAMS)
    got, params = tables["mart_sales_summary"], jobs.DEFAULT_PARAMS
    assert rows(got) == rows(marts.sales_summary(tables["fact_order_items"], tables["dim_customer"], params.run_ts))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if no table were small
    try:
        plan = got.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert plan.count("Exchange hashpartitioning(date_key") == 1  # groups are gathered once, not by order first
    assert plan.count("Exchange hashpartitioning(customer_id") == 2  # the order headers and the customers


def test_later_sales_groups_replace_those_of_the_same_grain(spark):
    folder = small_landing(spark)
    tables = build.build_all(spark, read_landing(spark, folder), jobs.DEFAULT_PARAMS)
    fact, cut = tables["fact_order_items"], F.lit(jobs.FIRST_RUN_CUTOFF).cast("timestamp_ntz")
    before, after = (marts.sales_summary(fact.where(some), tables["dim_customer"], jobs.DEFAULT_PARAMS.run_ts) for some in (F.col("_loaded_at") <= cut, F.col("_loaded_at") > cut))
    assert rows(jobs.upsert_composite_key(spark, folder)) == rows(upsert(before, after, marts.SALES_GRAIN))


def test_sales_of_a_fact_are_shuffled_by_customer_and_group_only(spark):
    tables = build.build_all(spark, read_landing(spark, small_landing(spark)), jobs.DEFAULT_PARAMS)
    fact = TableStore(spark, new_work_dir(spark, "fact")).write("fact_order_items", tables["fact_order_items"])
    customers = spark.createDataFrame([("ann", "gold"), ("ann", "new"), ("bob", None)], "customer_id string, segment string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if no table were small
    try:
        plan = marts.sales_summary(fact, customers, jobs.DEFAULT_PARAMS.run_ts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert plan.count("Exchange hashpartitioning") == 3  # facts and customers by customer, then their rows by group

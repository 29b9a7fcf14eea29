"""Ready-to-run jobs: each takes ``(spark, landing_dir)`` and returns a DataFrame.

``landing_dir`` holds the five landing tables and the channel seed as
Parquet.  Jobs that publish tables write them into a fresh store under the
session's shared checkpoint folder and return what they wrote, read back.
Default parameters: ``run_ts`` 2026-07-01 12:00, ``as_of`` 2026-07-01.
Replays of two consecutive runs use a first run over rows landed by
2025-07-01 00:00 at 2025-07-01 12:00, then a second over everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import sketches
from shopmarts.operators.surrogate_key import with_surrogate_key
from shopmarts.plans import affinity, build, catchup, conform, facts, history, lifetime, marts, pipeline, publish, quality, repair, reports, versions
from shopmarts.plans.build import DEFAULT_AS_OF, DEFAULT_RUN_TS, RunParams
from shopmarts.session import new_work_dir, written
from shopmarts.operators.high_water import high_water_filter as _above_target_mark
from shopmarts.operators.upsert import upsert
from shopmarts.sources.landing import Landing, ingest_extracts, load_seed, read_landing, table_path
from shopmarts.sources.schemas import CHANNEL_TABLE
from shopmarts.sources.store import TableStore
from shopmarts.streaming import jobs as streaming

FIRST_RUN_CUTOFF = dt.datetime(2025, 7, 1, 0, 0, 0)
FIRST_RUN_TS = dt.datetime(2025, 7, 1, 12, 0, 0)
FIRST_RUN_AS_OF = dt.date(2025, 7, 1)

DEFAULT_PARAMS = RunParams(DEFAULT_RUN_TS, DEFAULT_AS_OF)
FIRST_RUN_PARAMS = RunParams(FIRST_RUN_TS, FIRST_RUN_AS_OF)


def _landing(spark: SparkSession, landing_dir: str) -> Landing:
    return read_landing(spark, landing_dir)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def _warehouse(spark: SparkSession, landing_dir: str, params: RunParams = DEFAULT_PARAMS) -> dict:
    return build.build_all(spark, _landing(spark, landing_dir), params)


def _written_fact(spark: SparkSession, landing_dir: str, label: str):
    """Build the fact from landing, write it once, and return (store, tables, fact)."""
    tables = _warehouse(spark, landing_dir)
    store = _store(spark, label)
    fact = store.write("fact_order_items", tables["fact_order_items"])
    return store, tables, fact


# ---------------------------------------------------------------- staging layer


def stg_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return build.build_staging(_landing(spark, landing_dir))["stg_orders"]


def stg_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    return build.build_staging(_landing(spark, landing_dir))["stg_order_items"]


def stg_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return build.build_staging(_landing(spark, landing_dir))["stg_customers"]


def stg_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return build.build_staging(_landing(spark, landing_dir))["stg_products"]


def stg_suppliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return build.build_staging(_landing(spark, landing_dir))["stg_suppliers"]


# -------------------------------------------------------------------- dimensions


def _published(spark: SparkSession, landing_dir: str, name: str, target: str | None) -> DataFrame:
    """Replace a dimension in the store at ``target``; by default in a new one."""
    store = TableStore(spark, target) if target else _store(spark, name)
    return store.write(name, _warehouse(spark, landing_dir)[name])


def dim_date(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    return _published(spark, landing_dir, "dim_date", target)


def dim_channel(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    return _published(spark, landing_dir, "dim_channel", target)


def dim_customer(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    return _published(spark, landing_dir, "dim_customer", target)


def dim_product(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    return _published(spark, landing_dir, "dim_product", target)


# ---------------------------------------------------------------- fact and marts


def fact_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _written_fact(spark, landing_dir, "fact")[2]


def _published_mart(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    return _store(spark, name).write(name, _warehouse(spark, landing_dir)[name])


def mart_sales_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _published_mart(spark, landing_dir, "mart_sales_summary")


def mart_customer_lifetime(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _published_mart(spark, landing_dir, "mart_customer_lifetime")


def mart_product_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _published_mart(spark, landing_dir, "mart_product_performance")


def rfm_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    fact = _warehouse(spark, landing_dir)["fact_order_items"]
    return marts.rfm_segments(fact, DEFAULT_PARAMS.as_of_date)


def rank_in_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.rank_in_category(_warehouse(spark, landing_dir)["mart_product_performance"])


def top_products_per_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.top_products_per_category(
        _warehouse(spark, landing_dir)["mart_product_performance"], k=3
    )


# ----------------------------------------------------------------------- reports


def daily_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.daily_kpis(_warehouse(spark, landing_dir)["fact_order_items"])


def monthly_category_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _warehouse(spark, landing_dir)
    return reports.monthly_category_sales(t["fact_order_items"], t["dim_product"])


def supplier_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _warehouse(spark, landing_dir)
    return reports.supplier_sales(t["fact_order_items"], t["dim_product"])


def sales_by_channel_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _warehouse(spark, landing_dir)
    return reports.sales_by_channel_type(t["fact_order_items"], t["dim_channel"])


def rfm_segment_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.rfm_segment_summary(_warehouse(spark, landing_dir)["mart_customer_lifetime"])


def first_order_cohorts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.first_order_cohorts(_warehouse(spark, landing_dir)["fact_order_items"])


# ------------------------------------------------------------------ data checks


def _landing_tables(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return _landing(spark, landing_dir).tables()


def _built_tables(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """Run a full refresh into a fresh store; return every table as written."""
    store = _store(spark, "build")
    pipeline.full_refresh(spark, _landing(spark, landing_dir), store, DEFAULT_PARAMS)
    written = {n: store.read(n) for n in build.ALL_TABLES if store.exists(n)}
    return {**build.build_staging(_landing(spark, landing_dir)), **written}


def check_suite(spark: SparkSession, landing_dir: str) -> DataFrame:
    tables = {**_landing_tables(spark, landing_dir), **_built_tables(spark, landing_dir)}
    return quality.check_suite(tables)


def check_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.not_null_violations(_landing_tables(spark, landing_dir))


def check_unique(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = _landing(spark, landing_dir)
    tables = {**landing.tables(), **build.build_staging(landing)}
    return quality.unique_violations(tables, list(quality.LANDING_TABLE_NAMES) + list(build.STAGING_TABLES))


def check_accepted_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.accepted_values_violations(_warehouse(spark, landing_dir))


def check_relationships(spark: SparkSession, landing_dir: str) -> DataFrame:
    _, tables, fact = _written_fact(spark, landing_dir, "relationships")
    return quality.relationship_violations({**tables, "fact_order_items": fact})


def source_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.source_freshness(_landing_tables(spark, landing_dir), DEFAULT_PARAMS.run_ts)


def landing_contract_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.landing_contract_violations(_landing_tables(spark, landing_dir))


def quarantine_unparsed_numbers(spark: SparkSession, landing_dir: str) -> DataFrame:
    bad = quality.unparsed_numbers(_landing_tables(spark, landing_dir))
    return _store(spark, "quarantine").write("quarantine_unparsed_numbers", bad)


def landing_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.landing_profile(_landing_tables(spark, landing_dir))


def current_order_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.current_order_status(_landing(spark, landing_dir).orders)


def orphan_order_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = _landing(spark, landing_dir)
    return quality.orphan_order_lines(landing.order_items, landing.orders)


def late_arriving_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = _landing(spark, landing_dir)
    return quality.late_arriving_lines(landing.order_items, landing.orders)


# ---------------------------------------------------- two consecutive runs


class _TwoRuns:
    """A first build over rows landed by the cut-off, then a second run's fact.

    Only the tables a job needs are written: the first run's fact, the
    second run's fact delta and upserted fact; marts are written by callers.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, label: str):
        self.spark = spark
        self.store = _store(spark, label)
        landing = _landing(spark, landing_dir)
        self.first = build.build_all(spark, landing.loaded_through(FIRST_RUN_CUTOFF), FIRST_RUN_PARAMS)
        self.second = build.build_all(spark, landing, DEFAULT_PARAMS)
        self.fact1 = self.store.write("fact_order_items_run1", self.first["fact_order_items"])
        delta = pipeline.fact_delta(
            self.second["stg_order_items"], self.second["stg_orders"], self.second["dim_product"],
            self.fact1,
        )
        self.delta = self.store.write("fact_delta", delta)
        self.fact2 = self.store.write("fact_order_items", upsert(self.fact1, self.delta, "item_id"))

    def changed_days(self) -> DataFrame:
        return self.store.write("changed_days", pipeline.changed_days(self.delta, self.fact1))

    def first_mart(self, name: str) -> DataFrame:
        t = self.first
        if name == "mart_sales_summary":
            df = marts.sales_summary(self.fact1, t["dim_customer"], FIRST_RUN_TS)
        elif name == "mart_product_performance":
            df = marts.product_performance(self.fact1, t["dim_product"], FIRST_RUN_TS)
        else:
            df = marts.customer_lifetime(self.fact1, t["dim_customer"], FIRST_RUN_AS_OF, FIRST_RUN_TS)
        return self.store.write(f"{name}_run1", df)


def fact_incremental(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _TwoRuns(spark, landing_dir, "fact_incremental").fact2


def sales_summary_delta(spark: SparkSession, landing_dir: str) -> DataFrame:
    r = _TwoRuns(spark, landing_dir, "sales_summary_delta")
    out = pipeline.sales_summary_delta(
        r.first_mart("mart_sales_summary"), r.fact2, r.second["dim_customer"], DEFAULT_PARAMS
    )
    return r.store.write("mart_sales_summary", out)


def product_performance_delta(spark: SparkSession, landing_dir: str) -> DataFrame:
    r = _TwoRuns(spark, landing_dir, "product_performance_delta")
    out = pipeline.product_performance_delta(
        r.first_mart("mart_product_performance"), r.fact2, r.second["dim_product"], DEFAULT_PARAMS
    )
    return r.store.write("mart_product_performance", out)


def customer_lifetime_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    r = _TwoRuns(spark, landing_dir, "customer_lifetime_refresh")
    out = pipeline.customer_lifetime_refresh(
        r.first_mart("mart_customer_lifetime"), r.fact2, r.second["dim_customer"], DEFAULT_PARAMS
    )
    return r.store.write("mart_customer_lifetime", out)


def customer_lifetime_incremental(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The customer mart after two runs, the second one working from the totals that the first one stored."""
    r = _TwoRuns(spark, landing_dir, "customer_lifetime_incremental")
    orders = r.store.write("customer_orders", lifetime.order_totals(r.fact1))
    totals = r.store.write("customer_totals", lifetime.customer_totals(orders))
    r.first_mart("mart_customer_lifetime")
    replaced = r.fact1.join(r.delta.select("item_id"), "item_id", "left_semi")
    changes = r.store.write("order_changes", lifetime.order_changes(r.delta, replaced))
    orders = r.store.write("customer_orders", lifetime.updated_orders(orders, changes))
    totals = r.store.write("customer_totals", lifetime.updated_totals(totals, orders, changes))
    mart = marts.lifetime_of(marts.with_recency(totals, DEFAULT_PARAMS.as_of_date), r.second["dim_customer"], DEFAULT_PARAMS.run_ts)
    return r.store.write("mart_customer_lifetime", mart)


def sales_summary_recompute(spark: SparkSession, landing_dir: str) -> DataFrame:
    r = _TwoRuns(spark, landing_dir, "sales_summary_recompute")
    out = pipeline.sales_summary_recompute(
        r.first_mart("mart_sales_summary"), r.fact2, r.changed_days(), r.second["dim_customer"],
        DEFAULT_PARAMS,
    )
    return r.store.write("mart_sales_summary", out)


def product_performance_recompute(spark: SparkSession, landing_dir: str) -> DataFrame:
    r = _TwoRuns(spark, landing_dir, "product_performance_recompute")
    out = pipeline.product_performance_recompute(
        r.first_mart("mart_product_performance"), r.fact2, r.changed_days(), r.second["dim_product"],
        DEFAULT_PARAMS,
    )
    return r.store.write("mart_product_performance", out)


def check_composite_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    from shopmarts.operators.checks import duplicate_keys

    return duplicate_keys(product_performance_delta(spark, landing_dir), ["product_id", "date_key"])


def reconcile_incremental_marts(spark: SparkSession, landing_dir: str) -> DataFrame:
    r = _TwoRuns(spark, landing_dir, "reconcile")
    incremental = r.store.write(
        "mart_sales_summary_delta",
        pipeline.sales_summary_delta(
            r.first_mart("mart_sales_summary"), r.fact2, r.second["dim_customer"], DEFAULT_PARAMS
        ),
    )
    full = marts.sales_summary(r.fact2, r.second["dim_customer"], DEFAULT_PARAMS.run_ts)
    return reconcile_sales_summaries(full, incremental)


def reconcile_sales_summaries(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Grains where two sales summaries disagree on orders or net revenue."""
    grain = marts.SALES_GRAIN

    def totals(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*grain).agg(
            F.sum("total_orders").cast("bigint").alias(f"{side}_orders"),
            F.sum("total_net_revenue").cast("decimal(38,4)").alias(f"{side}_net"),
            F.lit(True).alias(f"{side}_present"),
        )

    a, b = totals(full, "full"), totals(incremental, "incremental")
    cond = None
    for k in grain:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    joined = a.join(b, cond, "full_outer")
    # Null-safe full outer join: take each grain value from the side that holds the row.
    keys = [F.when(a["full_present"].isNotNull(), a[k]).otherwise(b[k]).alias(k) for k in grain]
    status = (
        F.when(b["incremental_present"].isNull(), F.lit("missing_in_incremental"))
        .when(a["full_present"].isNull(), F.lit("extra_in_incremental"))
        .when(
            ~a["full_orders"].eqNullSafe(b["incremental_orders"])
            | ~a["full_net"].eqNullSafe(b["incremental_net"]),
            F.lit("different"),
        )
    )
    return joined.select(
        *keys, "full_orders", "incremental_orders", "full_net", "incremental_net", status.alias("status")
    ).filter(F.col("status").isNotNull())


# Backfill window used by the backfill job.
BACKFILL_FIRST_DAY = 20250101
BACKFILL_LAST_DAY = 20250331


def mart_backfill_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    tables = _warehouse(spark, landing_dir)
    store = _store(spark, "backfill")
    fact = store.write("fact_order_items", tables["fact_order_items"])
    early = fact.filter(F.col("_loaded_at") <= F.lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz"))
    target = store.write(
        "mart_sales_summary_before", marts.sales_summary(early, tables["dim_customer"], FIRST_RUN_TS)
    )
    out = backfill_days(
        target, fact, tables["dim_customer"], BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY, DEFAULT_PARAMS
    )
    return store.write("mart_sales_summary", out)


def backfill_days(
    target: DataFrame, fact: DataFrame, dim_customer: DataFrame, first_day: int, last_day: int,
    params: RunParams,
) -> DataFrame:
    """Rebuild the sales summary for ``first_day..last_day`` (date keys) from the whole fact."""
    in_range = (F.col("date_key") >= first_day) & (F.col("date_key") <= last_day)
    rebuilt = marts.sales_summary(fact.filter(in_range), dim_customer, params.run_ts)
    kept = target.filter(F.col("date_key").isNull() | ~in_range)
    return kept.unionByName(rebuilt)


def high_water_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    items = build.build_staging(_landing(spark, landing_dir))["stg_order_items"]
    target = items.filter(F.col("_loaded_at") <= F.lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz"))
    return _above_target_mark(items, target)


def upsert_single_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    customers = build.build_staging(_landing(spark, landing_dir))["stg_customers"]
    cut = F.lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz")
    return upsert(customers.filter(F.col("_loaded_at") <= cut), customers.filter(F.col("_loaded_at") > cut), "customer_id")


def upsert_composite_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    tables = _warehouse(spark, landing_dir)
    lines, cut = tables["stg_order_items"], F.lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz")

    def summary(some: DataFrame) -> DataFrame:
        return marts.segment_sales(build.build_segment_fact({**tables, "stg_order_items": some}), DEFAULT_PARAMS.run_ts)

    delta = _store(spark, "upsert_composite_key").write("delta", summary(lines.filter(F.col("_loaded_at") > cut)))
    return upsert(summary(lines.filter(F.col("_loaded_at") <= cut)), delta, marts.SALES_GRAIN)


# ------------------------------------------------------------------- pipelines


def full_refresh_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = _store(spark, "full_refresh")
    return pipeline.full_refresh(spark, _landing(spark, landing_dir), store, DEFAULT_PARAMS)


def deduplicated_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A full build from the latest landed version of each record."""
    latest = history.deduplicated(_landing(spark, landing_dir))
    return pipeline.full_refresh(spark, latest, _store(spark, "deduplicated"), DEFAULT_PARAMS)


def _after_first_build(spark: SparkSession, landing_dir: str, label: str):
    store = _store(spark, label)
    landing = _landing(spark, landing_dir)
    pipeline.full_refresh(spark, landing.loaded_through(FIRST_RUN_CUTOFF), store, FIRST_RUN_PARAMS)
    return store, landing


def incremental_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    store, landing = _after_first_build(spark, landing_dir, "incremental_build")
    return pipeline.incremental(spark, landing, store, DEFAULT_PARAMS, mode="delta")


def incremental_build_recompute(spark: SparkSession, landing_dir: str) -> DataFrame:
    store, landing = _after_first_build(spark, landing_dir, "incremental_build_recompute")
    return pipeline.incremental(spark, landing, store, DEFAULT_PARAMS, mode="recompute")


def rerun_after_interruption(spark: SparkSession, landing_dir: str) -> DataFrame:
    store, landing = _after_first_build(spark, landing_dir, "rerun_after_interruption")
    pipeline.incremental(spark, landing, store, DEFAULT_PARAMS, mode="recompute", stop_after="fact")
    return pipeline.incremental(spark, landing, store, DEFAULT_PARAMS, mode="recompute")


# ------------------------------------------------------- keys, replay, sketches


def fact_surrogate_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    fact = _written_fact(spark, landing_dir, "surrogate_key")[2]
    return with_surrogate_key(fact, "order_item_sk", last_key=0)


def incremental_catchup(spark: SparkSession, landing_dir: str) -> DataFrame:
    fact = catchup.catchup_fact(_landing(spark, landing_dir))
    return _store(spark, "catchup").write("fact_order_items", fact)


def approx_daily_distinct_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sketches.approx_daily_distinct_counts(_warehouse(spark, landing_dir)["fact_order_items"])


def approx_order_value_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(_warehouse(spark, landing_dir)["fact_order_items"])


def heavy_hitter_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    fact = _written_fact(spark, landing_dir, "heavy_hitters")[2]
    return sketches.heavy_hitters(fact, "product_id", min_share=0.01)


def fact_declared_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    return conform.conform(_warehouse(spark, landing_dir)["fact_order_items"], conform.FACT_DECLARED)


def customer_lifetime_declared_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    return conform.conform(_warehouse(spark, landing_dir)["mart_customer_lifetime"], conform.CUSTOMER_LIFETIME_DECLARED)


def product_performance_declared_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    return conform.conform(_warehouse(spark, landing_dir)["mart_product_performance"], conform.PRODUCT_PERFORMANCE_DECLARED)


def dim_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers and products whose rows changed between the first build and the current one."""
    landing = _landing(spark, landing_dir)
    before = build.build_all(spark, landing.loaded_through(FIRST_RUN_CUTOFF), FIRST_RUN_PARAMS)
    after = build.build_all(spark, landing, DEFAULT_PARAMS)
    keys = {"dim_customer": "customer_id", "dim_product": "product_id"}
    customers, products = (history.dimension_changes(before[name], after[name], name, key) for name, key in keys.items())
    return customers.unionByName(products)


def incremental_product_costs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows of an incrementally loaded fact whose product has been re-priced since."""
    products = build.build_staging(history.deduplicated(_landing(spark, landing_dir)))["stg_products"]
    return history.outdated_costs(fact_incremental(spark, landing_dir), products)


def deduplicated_fact_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fact from the latest version of each line, order and product."""
    tables = build.build_all(spark, history.deduplicated(_landing(spark, landing_dir)), DEFAULT_PARAMS)
    return _store(spark, "deduplicated_fact").write("fact_order_items", tables["fact_order_items"])


def _latest_tables(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """All tables, lazily, from the latest version of each landed record."""
    return build.build_all(spark, history.deduplicated(_landing(spark, landing_dir)), DEFAULT_PARAMS)


def dim_product_history(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    """The versions of each product, replacing the history table at ``target``."""
    store = TableStore(spark, target) if target else _store(spark, "product_history")
    return store.write("dim_product_history", versions.product_history(_landing(spark, landing_dir).products))


def dim_customer_history(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    """The versions of each customer, replacing the history table at ``target``."""
    store = TableStore(spark, target) if target else _store(spark, "customer_history")
    return store.write("dim_customer_history", versions.customer_history(_landing(spark, landing_dir).customers))


def fact_cost_at_sale(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order lines with the cost that their product had when they were sold."""
    t = _latest_tables(spark, landing_dir)
    fact = facts.build_fact(t["stg_order_items"], t["stg_orders"], t["dim_product"], with_order_ts=True)
    return versions.cost_at_sale(fact, versions.product_history(_landing(spark, landing_dir).products))


def returns_and_cancellations(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _latest_tables(spark, landing_dir)
    return reports.returns_and_cancellations(t["fact_order_items"], t["dim_product"])


def distinct_orders_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _latest_tables(spark, landing_dir)
    fact = _store(spark, "rollup").write("fact_order_items", t["fact_order_items"])
    return reports.distinct_orders_rollup(fact, t["dim_product"], t["dim_customer"])


def customer_account_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    return affinity.account_groups(build.build_staging(_landing(spark, landing_dir))["stg_customers"])


def products_bought_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = _landing(spark, landing_dir)
    return affinity.bought_together(landing.order_items.join(landing.orders, "order_id", "left_semi"))


def fact_repair(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    """Repair the incrementally loaded fact, write it to ``target`` and return what was wrong."""
    store = TableStore(spark, target) if target else _store(spark, "fact_repair")
    fact, expected = fact_incremental(spark, landing_dir), deduplicated_fact_order_items(spark, landing_dir)
    problems = store.write("fact_problems", repair.fact_problems(fact, expected))
    store.write("fact_order_items", repair.repaired(fact, expected, problems))
    return problems


def publish_declared_tables(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    """Publish dimensions, fact and marts at ``target``, without the rows that break their declaration."""
    tables = _warehouse(spark, landing_dir)
    fact = written(tables["fact_order_items"], "fact")
    tables |= {"fact_order_items": fact} | build.build_marts(fact, tables, DEFAULT_PARAMS)
    return publish.publish(spark, TableStore(spark, target) if target else _store(spark, "published"), tables)


def conform_declared_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    return conform.conform_sales_summary(_warehouse(spark, landing_dir)["mart_sales_summary"])


# ------------------------------------------------------------ seed and ingest


def seed_load(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    """Replace the channel seed in the store at ``target``; by default in a new one."""
    store = TableStore(spark, target) if target else _store(spark, "seed")
    lookup = load_seed(spark, table_path(landing_dir, CHANNEL_TABLE), fmt="parquet")
    return store.write("channel_lookup", lookup)


def landing_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    extracts = _landing_tables(spark, landing_dir)
    out = new_work_dir(spark, "landing")
    return ingest_extracts(spark, extracts, out, DEFAULT_PARAMS.run_ts, reject_dir=f"{out}/_rejected")


# --------------------------------------------------------------------- streams


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    work = new_work_dir(spark, label)
    return work, f"{work}/_checkpoints"


def stream_landing_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_landing_ingest")
    return streaming.stream_landing_ingest(
        spark, landing_dir, f"{work}/landing", ckpt, DEFAULT_PARAMS.run_ts
    )


def stream_fact_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_fact")
    return streaming.stream_fact_order_items(
        spark, landing_dir, _landing(spark, landing_dir), f"{work}/fact", ckpt, DEFAULT_PARAMS.run_ts
    )


def stream_sales_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_sales_summary")
    return streaming.stream_sales_summary(
        spark, landing_dir, _landing(spark, landing_dir), work, ckpt, DEFAULT_PARAMS.run_ts
    )


def stream_load_volume(spark: SparkSession, landing_dir: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_load_volume")
    return streaming.stream_load_volume(spark, landing_dir, work, ckpt)


def stream_missing_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    work, ckpt = _stream_dirs(spark, "stream_missing_headers")
    return streaming.stream_missing_headers(spark, landing_dir, f"{work}/reports", ckpt)


# ------------------------------------------------------------ scans and sinks


def scan_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _landing(spark, landing_dir).orders


def scan_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _landing(spark, landing_dir).order_items


def scan_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _landing(spark, landing_dir).customers


def scan_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _landing(spark, landing_dir).products


def scan_suppliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _landing(spark, landing_dir).suppliers


def sink_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish the five staging tables as session views; return the order-line view."""
    for name, df in build.build_staging(_landing(spark, landing_dir)).items():
        df.createOrReplaceTempView(name)
    return spark.table("stg_order_items")


def sink_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish the customer dimension as a table version, replacing the previous one."""
    return dim_customer(spark, landing_dir)


def pipeline_end_to_end(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A scheduled run on an empty store (a full build), then a second run with no new rows."""
    store = _store(spark, "pipeline")
    landing = _landing(spark, landing_dir)
    pipeline.run(spark, landing, store, DEFAULT_PARAMS)
    return pipeline.run(spark, landing, store, RunParams(dt.datetime(2026, 7, 2, 12), dt.date(2026, 7, 2)))

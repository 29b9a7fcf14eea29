"""Laws of the incremental runs, upserts and restarts."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.operators.upsert import upsert
from shopmarts.plans import build, marts, pipeline
from shopmarts.plans.build import STAGING_TABLES, RunParams
from shopmarts.session import new_work_dir
from shopmarts.sources.landing import read_landing
from shopmarts.sources.store import TableStore

RUN1 = RunParams(dt.datetime(2025, 7, 1, 12), dt.date(2025, 7, 1))
RUN2 = RunParams(dt.datetime(2026, 7, 1, 12), dt.date(2026, 7, 1))
CUTOFF = dt.datetime(2025, 7, 1)


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def two_runs(spark, odd):
    """A first build over rows landed by the cut-off, then a recompute-mode second run."""
    store = TableStore(spark, new_work_dir(spark, "test-two-runs"))
    landing = read_landing(spark, odd)
    pipeline.full_refresh(spark, landing.loaded_through(CUTOFF), store, RUN1)
    counts = pipeline.incremental(spark, landing, store, RUN2, mode="recompute")
    return store, counts


def test_recompute_marts_equal_a_full_build_of_the_final_fact(two_runs):
    store, _ = two_runs
    fact = store.read("fact_order_items")
    full_sales = marts.sales_summary(fact, store.read("dim_customer"), RUN2.run_ts)
    full_perf = marts.product_performance(fact, store.read("dim_product"), RUN2.run_ts)
    assert _rows(store.read("mart_sales_summary"), ["_refreshed_at"]) == _rows(full_sales, ["_refreshed_at"])
    assert _rows(store.read("mart_product_performance"), ["_refreshed_at"]) == _rows(
        full_perf, ["_refreshed_at"]
    )


def test_ranks_run_one_to_n_in_each_day_and_category(two_runs):
    store, _ = two_runs
    perf = store.read("mart_product_performance")
    bad = (
        perf.groupBy("date_key", "category")
        .agg(F.count(F.lit(1)).alias("n"), F.min("rank_in_category").alias("lo"),
             F.max("rank_in_category").alias("hi"), F.count_distinct("rank_in_category").alias("d"))
        .filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
    )
    assert bad.count() == 0


def test_counts_cover_all_thirteen_tables(two_runs):
    _, counts = two_runs
    rows = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert len(rows) == 13 and all(v is not None for v in rows.values())
    assert rows["stg_order_items"] > 0 and rows["fact_order_items"] > 0


class StoppingStore(TableStore):
    """A store whose process ends right after it has written a given table."""

    stop_after = None

    def _stop(self, name):
        if name == self.stop_after:
            raise KeyboardInterrupt(name)

    def write(self, name, *args, **kwargs):
        out = super().write(name, *args, **kwargs)
        self._stop(name)
        return out

    def write_months(self, name, *args, **kwargs):
        out = super().write_months(name, *args, **kwargs)
        self._stop(name)
        return out


@pytest.fixture(scope="module")
def first_build(spark, sf001):
    root = new_work_dir(spark, "test-first-build")
    pipeline.full_refresh(spark, read_landing(spark, sf001).loaded_through(CUTOFF), TableStore(spark, root), RUN1)
    return root.removeprefix("file://").removeprefix("file:")


@pytest.mark.parametrize("follow_up", ["restarted", "next day's run"])
@pytest.mark.parametrize(
    "table", ["dim_product", "_fact_delta", "_changed_days", "fact_order_items", "_days_mart_sales_summary", "mart_sales_summary", "mart_product_performance"]
)
def test_a_run_stopped_after_any_write_loses_nothing(spark, sf001, first_build, tmp_path, table, follow_up):
    shutil.copytree(first_build, tmp_path / "store")
    landing = read_landing(spark, sf001)
    store = StoppingStore(spark, str(tmp_path / "store"))
    store.stop_after = table
    with pytest.raises(KeyboardInterrupt):
        pipeline.incremental(spark, landing, store, RUN2)
    store = TableStore(spark, store.root)
    pipeline.incremental(spark, landing, store, RUN2 if follow_up == "restarted" else RunParams(dt.datetime(2026, 7, 2, 12), dt.date(2026, 7, 2)))
    fact = store.read("fact_order_items")
    whole = build.build_all(spark, landing, RUN2)
    assert fact.select("item_id").distinct().count() == whole["fact_order_items"].select("item_id").distinct().count()
    for name, mart in build.build_marts(fact, {n: store.read(n) for n in build.DIMENSION_TABLES}, RUN2).items():
        if name != "mart_customer_lifetime":
            assert _rows(store.read(name), ["_refreshed_at"]) == _rows(mart, ["_refreshed_at"]), name


def test_untouched_months_keep_their_files(spark, sf001, first_build, tmp_path):
    shutil.copytree(first_build, tmp_path / "store")
    store = TableStore(spark, str(tmp_path / "store"))
    landing = read_landing(spark, sf001)
    before = store.month_paths("fact_order_items")
    pipeline.incremental(spark, landing.loaded_through(dt.datetime(2025, 7, 20)), store, RUN2)
    after = store.month_paths("fact_order_items")
    touched = {m for m in after if after[m] != before.get(m)}
    assert touched and len(touched) < len(after) / 2
    files = store.read("fact_order_items", sorted(touched)[:1]).inputFiles()
    assert files and all(f"_month={sorted(touched)[0]}/" in f for f in files), "a reader of one month opens no other"


def test_a_month_that_becomes_empty(spark):
    store = TableStore(spark, new_work_dir(spark, "test-empty-month"))
    rows = spark.createDataFrame([(20250101, "a"), (20250202, "b"), (None, "c")], "date_key int, v string")
    store.write("t", rows, "one", month_of="date_key")
    store.write_months("t", rows.where("v = 'a'"), [202501, 202502], "two", "date_key")
    assert _rows(store.read("t")) == sorted([(20250101, "a"), (None, "c")], key=repr)
    assert store.read("t", [202502]).count() == 0 == store.read("t", [209901]).count()
    assert store.read("nothing") is None


def test_rerun_without_new_rows_changes_only_audit_columns(spark, odd, two_runs):
    store_ok, _ = two_runs
    before = {n: store_ok.read(n) for n in ("fact_order_items", "mart_sales_summary")}
    landing = read_landing(spark, odd)
    later = RunParams(dt.datetime(2026, 7, 2, 12), dt.date(2026, 7, 2))
    pipeline.incremental(spark, landing, store_ok, later, mode="recompute")
    assert _rows(store_ok.read("fact_order_items")) == _rows(before["fact_order_items"])
    assert _rows(store_ok.read("mart_sales_summary"), ["_refreshed_at"]) == _rows(
        before["mart_sales_summary"], ["_refreshed_at"]
    )


def test_upsert_is_idempotent_and_keeps_null_keys(spark):
    schema = "k string, v int"
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema)
    delta = spark.createDataFrame([("b", 2), ("b", 3), ("c", 2), (None, 2)], schema)
    once = upsert(target, delta, "k")
    twice = upsert(once, delta, "k")
    expected = [("a", 1), ("b", 2), ("b", 3), ("c", 2), (None, 1), (None, 2)]
    assert _rows(once) == sorted(expected, key=repr)
    # Non-NULL keys are stable under repetition; NULL keys never match, so they accumulate.
    assert _rows(twice.filter("k is not null")) == _rows(once.filter("k is not null"))


def test_delta_mode_replaces_groups_that_span_both_runs(spark, odd):
    """Reference behaviour: a group fed by both runs keeps only the newer totals."""
    out = jobs.sales_summary_delta(spark, odd)
    full = jobs.mart_sales_summary(spark, odd)
    assert out.count() > 0
    diff = jobs.reconcile_sales_summaries(full, out)
    assert diff.filter(F.col("status") == "different").count() > 0


def test_staging_tables_are_published_as_views(spark, two_runs):
    for name in STAGING_TABLES:
        assert spark.catalog.tableExists(name)


def test_backfill_replaces_exactly_the_chosen_days(spark, odd):
    out = jobs.mart_backfill_days(spark, odd)
    full = jobs.mart_sales_summary(spark, odd)
    inside = "date_key between 20250101 and 20250331"
    assert _rows(out.filter(inside), ["_refreshed_at"]) == _rows(full.filter(inside), ["_refreshed_at"])
    outside = out.filter(f"date_key is null or not ({inside})")
    assert outside.filter(F.col("_refreshed_at") != F.lit("2025-07-01 12:00:00").cast("timestamp_ntz")).count() == 0


def test_reconcile_lists_each_grain_once_with_a_known_status(spark, odd):
    out = jobs.reconcile_incremental_marts(spark, odd)
    rows = out.collect()
    assert rows
    assert {r["status"] for r in rows} <= {"missing_in_incremental", "extra_in_incremental", "different"}
    grains = [tuple(r)[:4] for r in rows]
    assert len(grains) == len(set(grains))
    for r in rows:
        if r["status"] == "missing_in_incremental":
            assert r["incremental_orders"] is None and r["full_orders"] is not None


def test_composite_key_check_finds_repeated_product_days(spark, odd):
    out = jobs.check_composite_key(spark, odd)
    assert out.count() > 0 and out.filter("occurrences < 2").count() == 0

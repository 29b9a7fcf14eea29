"""End-to-end builds into a :class:`~shopmarts.sources.store.TableStore`.

``full_refresh`` rebuilds every table from landing.  ``incremental`` is the
scheduled run that follows.  Staging tables are views over landing, so filters
reach its files.  Dimensions are rebuilt.  The fact takes the lines above its
load-time mark, upserted on ``item_id``, and the marts are refreshed in one of
two modes:

``delta``
    The daily marts aggregate only fact rows newer than their last refresh
    and replace matching grain rows.  Cheap, but a group that spans two
    runs keeps only the newer totals and ranks cover new rows only.
``recompute`` (default)
    Every day touched by a new or replaced fact row, days without a date
    included, is rebuilt from the fact.  So are days with rows of a customer
    or product whose attributes changed.  The marts thus equal a full build.

The fact and the daily marts are kept by month, and a run reads and rewrites
only months that it touches.

A run can stop anywhere.  Its new fact rows and the days they touch are saved
before the fact is published.  A mart takes in all days saved, and all
dimension changes made, since its own last version, whichever run they belong
to.  So either the same run, restarted, or the next one completes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators.high_water import above_mark, high_water_mark
from shopmarts.operators.upsert import replace_partitions, upsert
from shopmarts.plans import build, facts, marts
from shopmarts.plans.build import ALL_TABLES, DIMENSION_TABLES, FACT_TABLE, STAGING_TABLES, RunParams
from shopmarts.sources.landing import Landing
from shopmarts.sources.store import TableStore, month

FACT_DELTA, CHANGED_DAYS = "_fact_delta", "_changed_days"
DAY = "date_key"

#: What each daily mart takes from a dimension: table, key and attributes it groups by.
MART_ATTRIBUTES = {
    "mart_sales_summary": ("dim_customer", "customer_id", ["segment"]),
    "mart_product_performance": ("dim_product", "product_id", ["name", "category", "sub_category"]),
}


def _counts(spark: SparkSession, store: TableStore, staging: dict[str, DataFrame]) -> DataFrame:
    counted = [
        (staging[n] if n in staging else store.read(n)).agg(F.lit(n).alias("table_name"), F.count("*").alias("row_count")) for n in ALL_TABLES
    ]
    return spark.createDataFrame(reduce(DataFrame.unionAll, counted).collect(), "table_name string, row_count bigint")


def staging_views(landing: Landing) -> dict[str, DataFrame]:
    """The five staging tables, also published as session views."""
    views = build.build_staging(landing)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def write_dimensions(
    spark: SparkSession, staging: dict[str, DataFrame], landing: Landing, store: TableStore, params: RunParams, run_id: str
) -> dict[str, DataFrame]:
    built = build.build_dimensions(spark, staging, landing, params.run_ts)
    return {name: store.write(name, df, run_id) for name, df in built.items()}


def full_refresh(
    spark: SparkSession,
    landing: Landing,
    store: TableStore,
    params: RunParams = RunParams(),
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all 13 tables; order: staging, dimensions, fact, marts.

    Returns ``table_name, row_count`` per table.
    """
    run_id = run_id or f"full-{params.run_ts.isoformat()}"
    staging = staging_views(landing)
    tables = {**staging, **write_dimensions(spark, staging, landing, store, params, run_id)}
    fact = store.write(FACT_TABLE, build.build_fact(tables), run_id, month_of=DAY)
    for name, df in build.build_marts(fact, tables, params).items():
        store.write(name, df, run_id, month_of=DAY if name in MART_ATTRIBUTES else None)
    return _counts(spark, store, staging)


# ------------------------------------------------------------------ incremental


def changed_members(old: DataFrame | None, new: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Keys whose rows (as a multiset of ``attributes``) differ between two dimension builds."""
    cols = [key] + attributes
    if old is None:
        return new.select(key).filter(F.col(key).isNotNull()).distinct()
    sides = old.select(*cols, F.lit(1).alias("side")).unionByName(new.select(*cols, F.lit(-1).alias("side")))
    return sides.filter(F.col(key).isNotNull()).groupBy(*cols).agg(F.sum("side").alias("more")).filter("more != 0").select(key).distinct()


def days_of_members(fact: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Distinct ``date_key`` values (NULL included) of fact rows of the given members."""
    return fact.join(members, key, "left_semi").select(DAY).distinct()


def fact_delta(
    stg_order_items: DataFrame, stg_orders: DataFrame, dim_product: DataFrame, target_fact: DataFrame | None
) -> DataFrame:
    """Fact rows of lines strictly above the target's load-time mark (all lines if none)."""
    new_lines = above_mark(stg_order_items, high_water_mark(target_fact))
    return facts.build_fact(new_lines, stg_orders, dim_product)


def changed_days(delta: DataFrame, target_fact: DataFrame | None) -> DataFrame:
    """``date_key`` values (NULL included) of new fact rows and of the rows they replace."""
    days = delta.select(DAY)
    if target_fact is not None:
        replaced = target_fact.join(delta.select("item_id").distinct(), "item_id", "left_semi").select(DAY)
        days = days.unionByName(replaced)
    return days.distinct()


def months_of(days: DataFrame) -> list[int]:
    """The months of some days: one per calendar month at most."""
    return [r["m"] for r in days.select(month(DAY).alias("m")).distinct().collect()]


def sales_summary_delta(target_mart: DataFrame, fact: DataFrame, dim_customer: DataFrame, params: RunParams) -> DataFrame:
    """Aggregate fact rows newer than the mart's last refresh; replace matching grains."""
    new_rows = above_mark(fact, high_water_mark(target_mart, "_refreshed_at"))
    return upsert(target_mart, marts.sales_summary(new_rows, dim_customer, params.run_ts), marts.SALES_GRAIN)


def product_performance_delta(target_mart: DataFrame, fact: DataFrame, dim_product: DataFrame, params: RunParams) -> DataFrame:
    """Aggregate and rank only newer fact rows; replace matching product-days."""
    new_rows = above_mark(fact, high_water_mark(target_mart, "_refreshed_at"))
    return upsert(target_mart, marts.product_performance(new_rows, dim_product, params.run_ts), ["product_id", DAY])


def _on_days(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Fact rows whose ``date_key`` is one of ``days`` (NULL compared as a value).

    The day list has one row per calendar day at most, plus NULL, so it is broadcast.
    """
    d = F.broadcast(days.select(F.col(DAY).alias("__day")))
    return fact.join(d, fact[DAY].eqNullSafe(d["__day"]), "left_semi")


def sales_summary_recompute(
    target_mart: DataFrame, fact: DataFrame, days: DataFrame, dim_customer: DataFrame, params: RunParams
) -> DataFrame:
    """Rebuild every changed day from the whole fact and replace those days."""
    return replace_partitions(target_mart, marts.sales_summary(_on_days(fact, days), dim_customer, params.run_ts), DAY, days)


def product_performance_recompute(
    target_mart: DataFrame, fact: DataFrame, days: DataFrame, dim_product: DataFrame, params: RunParams
) -> DataFrame:
    """Rebuild and re-rank every changed day from the whole fact; replace those days."""
    return replace_partitions(target_mart, marts.product_performance(_on_days(fact, days), dim_product, params.run_ts), DAY, days)


def customer_lifetime_refresh(
    target_mart: DataFrame | None, fact: DataFrame, dim_customer: DataFrame, params: RunParams
) -> DataFrame:
    """Recompute lifetime value from the whole fact; upsert on ``customer_id``."""
    fresh = marts.customer_lifetime(fact, dim_customer, params.as_of_date, params.run_ts)
    return fresh if target_mart is None else upsert(target_mart, fresh, "customer_id")


DELTA = {"mart_sales_summary": sales_summary_delta, "mart_product_performance": product_performance_delta}
RECOMPUTE = {"mart_sales_summary": sales_summary_recompute, "mart_product_performance": product_performance_recompute}


def publish_fact(store: TableStore, tables: dict[str, DataFrame], run_id: str) -> None:
    """Bring new and re-sent lines into the fact, month by month.

    The new rows and the days they touch are saved first.  A restart uses them
    again, unless another run has published a fact since.
    """
    if store.written_by(FACT_TABLE, run_id):
        return
    published = store.versions(FACT_TABLE)
    since = published[0].sequence if published else 0
    target = store.read(FACT_TABLE)
    if target is not None and high_water_mark(target) is None:
        target = None  # an empty target means a full load
    saved = store.written_by(FACT_DELTA, run_id)
    if saved and saved.sequence > since:
        delta = store.read_version(saved.path)
    else:
        delta = store.write(FACT_DELTA, fact_delta(tables["stg_order_items"], tables["stg_orders"], tables["dim_product"], target), run_id)
    days = store.write(CHANGED_DAYS, changed_days(delta, target), run_id)
    if target is None:
        store.write(FACT_TABLE, delta, run_id, month_of=DAY)
    else:
        months = months_of(days)
        store.write_months(FACT_TABLE, upsert(store.read(FACT_TABLE, months), delta, "item_id"), months, run_id, DAY)


def days_to_refresh(store: TableStore, mart: str, since: int, fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Days whose fact rows or dimension attributes changed after a mart's last version."""
    name, key, attributes = MART_ATTRIBUTES[mart]
    days = [store.read_version(v.path) for v in store.versions(CHANGED_DAYS) if v.sequence > since]
    members = changed_members(store.read_before(name, since), dimension, key, attributes)
    return reduce(DataFrame.unionByName, [*days, days_of_members(fact, members, key)]).distinct()


def incremental(
    spark: SparkSession,
    landing: Landing,
    store: TableStore,
    params: RunParams,
    mode: str = "recompute",
    run_id: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """One scheduled run after an earlier build; see the module docstring.

    ``stop_after="fact"`` ends the run once the fact is published.  Returns
    ``table_name, row_count`` after the run.
    """
    if mode not in ("delta", "recompute"):
        raise ValueError(f"unknown mode {mode!r}")
    run_id = run_id or f"inc-{mode}-{params.run_ts.isoformat()}"
    staging = staging_views(landing)
    if all(store.written_by(n, run_id) for n in DIMENSION_TABLES):
        tables = {**staging, **{n: store.read(n) for n in DIMENSION_TABLES}}
    else:
        tables = {**staging, **write_dimensions(spark, staging, landing, store, params, run_id)}
    publish_fact(store, tables, run_id)
    if stop_after == "fact":
        return _counts(spark, store, staging)

    fact = store.read(FACT_TABLE)
    for name, (dimension, _, _) in MART_ATTRIBUTES.items():
        versions = store.versions(name)
        if any(v.run_id == store._label(run_id) for v in versions):
            continue
        if not versions:
            store.write(name, build.build_marts(fact, tables, params)[name], run_id, month_of=DAY)
        elif mode == "delta":
            store.write(name, DELTA[name](store.read(name), fact, tables[dimension], params), run_id, month_of=DAY)
        else:
            days = store.write(f"_days_{name}", days_to_refresh(store, name, versions[0].sequence, fact, tables[dimension]), run_id)
            months = months_of(days)
            rebuilt = RECOMPUTE[name](store.read(name, months), store.read(FACT_TABLE, months), days, tables[dimension], params)
            store.write_months(name, rebuilt, months, run_id, DAY)
    if not store.written_by("mart_customer_lifetime", run_id):
        lifetime = customer_lifetime_refresh(store.read("mart_customer_lifetime"), fact, tables["dim_customer"], params)
        store.write("mart_customer_lifetime", lifetime, run_id)
    return _counts(spark, store, staging)


def run(
    spark: SparkSession,
    landing: Landing,
    store: TableStore,
    params: RunParams,
    full: bool = False,
    mode: str = "recompute",
) -> DataFrame:
    """One scheduled run: a full refresh when asked for or when no fact exists yet,
    otherwise an incremental run.  Returns ``table_name, row_count``."""
    if full or not store.exists(FACT_TABLE):
        return full_refresh(spark, landing, store, params)
    return incremental(spark, landing, store, params, mode=mode)


__all__ = ["STAGING_TABLES", "full_refresh", "incremental", "run"]

"""Latest versions, changes between builds, declared types and published tables, on small built rows."""

import datetime as dt

from shopmarts import jobs
from shopmarts.functions.parsing import parse_money, parse_whole_number
from shopmarts.plans import  quality
from shopmarts.plans.build import build_all
from shopmarts.session import new_work_dir
from shopmarts.sources.landing import load_seed
from shopmarts.sources.store import TableStore

T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_deduplicated_fact_has_each_line_once(spark, odd):
    fact = jobs.deduplicated_fact_order_items(spark, odd)
    assert fact.count() == fact.select("item_id").distinct().count() > 0


def test_numbers_followed_by_a_line_break_do_not_parse(spark):
    df = spark.createDataFrame([("7",), ("7\n",), ("7\r",), ("7\r\n",), (" 7 ",)], "v string")
    assert [r[0] for r in df.select(parse_money("v")).collect()] == [7, None, None, None, 7]
    assert [r[0] for r in df.select(parse_whole_number("v")).collect()] == [7, None, None, None, 7]


def test_unicode_white_space_is_blank(spark, odd):
    landing = {t: df.limit(0) for t, df in jobs.read_landing(spark, odd).tables().items()}
    suppliers = landing["lnd_suppliers"]
    landing["lnd_suppliers"] = spark.createDataFrame([("1", "　 "), ("2", "\n"), ("3", "x\n")], "supplier_id string, name string").selectExpr("supplier_id", "name", *[f"CAST(NULL AS {t}) AS {c}" for c, t in suppliers.dtypes[2:]])
    got = quality.landing_profile(landing).where("table_name = 'lnd_suppliers' AND column_name = 'name'").first()
    assert got.blank_count == 2


def test_publishing_twice_leaves_the_second_result(spark, sf001, odd):
    target = new_work_dir(spark, "test-publish")
    jobs.dim_customer(spark, sf001, target)
    second = jobs.dim_customer(spark, odd, target)
    current = TableStore(spark, target).read("dim_customer")
    assert rows(current) == rows(second) == rows(build_all(spark, jobs.read_landing(spark, odd), jobs.DEFAULT_PARAMS)["dim_customer"])


def test_building_lazily_runs_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lazy", "")
    landing = jobs.read_landing(spark, sf001)
    before = len(tracker.getJobIdsForGroup("lazy"))
    build_all(spark, landing)
    assert len(tracker.getJobIdsForGroup("lazy")) == before
    spark.sparkContext._jsc.clearJobGroup()


def test_seed_file_is_read_verbatim(spark, tmp_path):
    (tmp_path / "seed.csv").write_text("channel_key,channel_name,channel_type\n web , ,\n")
    assert rows(load_seed(spark, str(tmp_path / "seed.csv"))) == [(" web ", " ", "")]

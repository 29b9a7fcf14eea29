"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

from shopmarts.sources.schemas import ALL_INPUT_TABLES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in ALL_INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and v != v:
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalised(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalised(spark_rows), normalised(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, reference rows {sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in reference: {only_b}"
    )


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    cols, duck = duckdb_rows(data_dir, sql)
    assert cols == spark_df.columns, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert normalised(got) == normalised(duck), diff_rows(got, duck)

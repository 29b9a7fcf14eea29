"""Reading the landing layer, ingesting extracts into it, and loading the seed.

A *landing directory* holds one Parquet table per landing table
(``lnd_orders.parquet`` ...) plus the ``channel_lookup`` seed.  Tables are
always read with their declared schema, so column pruning and filters on
``_loaded_at`` reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopmarts.sources.schemas import (
    CHANNEL_SCHEMA,
    CHANNEL_TABLE,
    DEFAULT_SOURCES,
    LANDING_COLUMNS,
    LANDING_KEYS,
    LANDING_SCHEMAS,
    LANDING_TABLES,
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landing_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_channel_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(CHANNEL_SCHEMA).parquet(table_path(base_dir, CHANNEL_TABLE))


@dataclass
class Landing:
    """The six inputs of a build: five landing tables and the channel seed."""

    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    products: DataFrame
    suppliers: DataFrame
    channels: DataFrame
    extra: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return {
            "lnd_orders": self.orders,
            "lnd_order_items": self.order_items,
            "lnd_customers": self.customers,
            "lnd_products": self.products,
            "lnd_suppliers": self.suppliers,
            CHANNEL_TABLE: self.channels,
        }[name]

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in LANDING_TABLES}

    def visible(self, predicate) -> Landing:
        """Restrict every landing table (not the seed) by a predicate on ``_loaded_at``.

        Used to replay history: a run at time T sees only rows landed by T.
        Rows with a NULL load time never satisfy the predicate.
        """
        f = {t: df.filter(predicate(F.col("_loaded_at"))) for t, df in self.tables().items()}
        return Landing(
            f["lnd_orders"],
            f["lnd_order_items"],
            f["lnd_customers"],
            f["lnd_products"],
            f["lnd_suppliers"],
            self.channels,
        )

    def loaded_through(self, ts: dt.datetime) -> Landing:
        """Rows with ``_loaded_at <= ts``."""
        return self.visible(lambda c: c <= ts_literal(ts))

    def loaded_before(self, ts: dt.datetime) -> Landing:
        """Rows with ``_loaded_at < ts``."""
        return self.visible(lambda c: c < ts_literal(ts))


def read_landing(spark: SparkSession, base_dir: str) -> Landing:
    """Read all six inputs of a build from one directory."""
    return Landing(
        read_landing_table(spark, base_dir, "lnd_orders"),
        read_landing_table(spark, base_dir, "lnd_order_items"),
        read_landing_table(spark, base_dir, "lnd_customers"),
        read_landing_table(spark, base_dir, "lnd_products"),
        read_landing_table(spark, base_dir, "lnd_suppliers"),
        read_channel_lookup(spark, base_dir),
    )


def ts_literal(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")


# --------------------------------------------------------------------------- ingest


def with_landing_defaults(extract: DataFrame, table: str, run_ts: dt.datetime) -> DataFrame:
    """Conform an extract to its landing table, filling defaults for absent columns.

    Columns present in the extract are cast to their declared type and never
    overwritten, even where NULL.  Absent columns take their default:
    ``_loaded_at`` = ``run_ts``, ``_source`` = the table's feeding system,
    ``order_discount`` = 0; any other absent column is NULL.
    """
    present = {c.lower(): c for c in extract.columns}
    defaults = {
        "_loaded_at": ts_literal(run_ts),
        "_source": F.lit(DEFAULT_SOURCES[table]),
        "order_discount": F.lit(0.0),
    }
    out = []
    for name, dtype, _ in LANDING_COLUMNS[table]:
        if name in present:
            out.append(F.col(present[name]).cast(dtype).alias(name))
        elif name in defaults:
            out.append(defaults[name].cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return extract.select(*out)


def split_rejects(conformed: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a key (accepted) and rows whose key is NULL (rejected)."""
    key = F.col(LANDING_KEYS[table])
    return conformed.filter(key.isNotNull()), conformed.filter(key.isNull())


def ingest_extracts(
    spark: SparkSession,
    extracts: dict[str, DataFrame],
    landing_dir: str,
    run_ts: dt.datetime,
    reject_dir: str | None = None,
) -> DataFrame:
    """Append raw extracts to the landing tables under ``landing_dir``.

    Each extract is conformed to its declared schema with defaults filled,
    rows with a NULL key are rejected (and written to ``reject_dir`` when
    given), and all other rows are appended, repeats included.  Returns one
    row per table: ``table_name, rows_appended, rows_rejected``.
    """
    rows = []
    for table, extract in extracts.items():
        conformed = with_landing_defaults(extract, table, run_ts)
        counted = {}
        for name, part, folder in zip(("accepted", "rejected"), split_rejects(conformed, table), (landing_dir, reject_dir), strict=True):
            counted[name] = seen = Observation(name)
            part = part.observe(seen, F.count(F.lit(1)).alias("n"))
            if folder is None:
                part.write.format("noop").mode("append").save()
            else:
                part.write.mode("append").parquet(table_path(folder, table))
        rows.append((table, *(seen.get["n"] for seen in counted.values())))
    return spark.createDataFrame(rows, "table_name string, rows_appended bigint, rows_rejected bigint")


def load_seed(spark: SparkSession, source_path: str, fmt: str = "csv") -> DataFrame:
    """Read the sales-channel lookup as three text columns, exactly as given."""
    reader = spark.read.schema(CHANNEL_SCHEMA)
    if fmt == "csv":
        # Keep values verbatim: no trimming, and empty fields, which the reader gives as NULL, are empty text.
        return reader.options(
            header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(source_path).na.fill("")
    return reader.format(fmt).load(source_path)

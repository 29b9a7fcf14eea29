"""A folder of tables that are replaced as a whole or month by month.

Spark cannot overwrite a path that the same query reads, so every write of a
table goes to a new version folder.  A version counts once Spark's job commit
has left its ``_SUCCESS`` file there; an interrupted write is never seen.

``write`` replaces a table.  ``write_months`` replaces only the months it
names: readers take each month from the newest version that has it, so all
other months keep their files, and a reader that names its months opens no
others.  Versions carry the id of the run that wrote them.  That is all the
state a restarted run needs to find out what is left to do.

Old versions stay until the storage's own retention rules remove them.  The
store assumes one writer at a time.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The folder level of monthly tables, and the month of rows without a date.
MONTH, NO_MONTH = "_month", 0
#: Marks the row that stands for a month in which nothing is left.
EMPTY = "_empty"


class Version(NamedTuple):
    sequence: int
    whole: bool
    run_id: str
    path: str


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def names(self, path: str) -> list[str]:
        """Names in a folder; none if it does not exist."""
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []

    def versions(self, name: str) -> list[Version]:
        """Committed versions of a table, newest first."""
        found = []
        for folder in sorted(self.names(f"{self.root}/{name}"), reverse=True):
            path = f"{self.root}/{name}/{folder}"
            if "_SUCCESS" in self.names(path):
                sequence, kind, run_id = folder.split("-", 2)
                found.append(Version(int(sequence), kind == "whole", run_id, path))
        return found

    def written_by(self, name: str, run_id: str) -> Version | None:
        return next((v for v in self.versions(name) if v.run_id == self._label(run_id)), None)

    @staticmethod
    def _label(run_id: str) -> str:
        return "".join(c if c.isalnum() or c in "-_" else "_" for c in run_id)

    def _new_path(self, name: str, kind: str, run_id: str) -> str:
        return f"{self.root}/{name}/{time.time_ns():020d}-{kind}-{self._label(run_id)}"

    def write(self, name: str, df: DataFrame, run_id: str = "", month_of: str | None = None) -> DataFrame:
        """Replace a table and return it read back; by months of a date key column if one is named."""
        path = self._new_path(name, "whole", run_id)
        if month_of is None:
            df.write.parquet(path)
        else:
            df.withColumns({MONTH: month(month_of), EMPTY: F.lit(False)}).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)
        return self.read_version(path) if month_of is None else self.read(name)

    def write_months(self, name: str, df: DataFrame, months: list[int], run_id: str, month_of: str) -> DataFrame:
        """Replace the given months of a monthly table; ``df`` holds all their rows."""
        path = self._new_path(name, "months", run_id)
        rows = df.withColumns({MONTH: month(month_of), EMPTY: F.lit(False)})
        nothing = self.spark.createDataFrame([(m, True) for m in months], f"{MONTH} int, {EMPTY} boolean")
        rows.unionByName(nothing, allowMissingColumns=True).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)
        return self.read(name)

    def read_version(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def month_paths(self, name: str) -> dict[int, str]:
        """The folder that holds each month of a monthly table now."""
        paths: dict[int, str] = {}
        for version in self.versions(name):
            for folder in self.names(version.path):
                if folder.startswith(f"{MONTH}="):
                    paths.setdefault(int(folder.split("=")[1]), f"{version.path}/{folder}")
            if version.whole:
                break
        return paths

    def read(self, name: str, months: list[int] | None = None) -> DataFrame | None:
        """The current table, or only the given months of it; None if it was never written."""
        versions = self.versions(name)
        if not versions:
            return None
        paths = self.month_paths(name)
        if not paths:
            return self.read_version(versions[0].path)
        wanted = [path for m, path in sorted(paths.items()) if months is None or m in months]
        table = self.spark.read.parquet(*(wanted or list(paths.values())[:1])).where(f"NOT {EMPTY}").drop(EMPTY)
        return table if wanted else table.limit(0)

    def read_before(self, name: str, sequence: int) -> DataFrame | None:
        """A table replaced as a whole, as it was before a point in time."""
        return next((self.read_version(v.path) for v in self.versions(name) if v.sequence < sequence), None)


def month(date_key: str):
    """The month (``yyyymm``) of an integer date key."""
    return F.coalesce(F.expr(f"int({date_key} div 100)"), F.lit(NO_MONTH))

"""Stored tables of which a run replaces some partitions and leaves the others alone.

Such a table is ordinary partitioned Parquet.  New rows are written once, in full, to a folder beside the
partitions that Spark's readers skip; then its partitions change places with those of the table, which
copies nothing.  A run that stops in between leaves them behind, and whoever uses the table next puts
them in place before anything else, so no partition stays half replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewatch.session import run_id
from feewatch.sources.publish import commit_run, latest_complete

_WAITING = "_replacements"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def among(column: Column, values: list) -> Column:
    """Whether ``column`` is one of ``values``, of which one may be None."""
    known = column.isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(None in values))


@dataclass(frozen=True)
class PartitionedTable:
    """A table of ``schema`` under ``folder``, partitioned by ``column``."""

    spark: SparkSession
    folder: str
    schema: T.StructType
    column: str

    def _path(self, path: str):
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._path(path)
        return fs.exists(jpath)

    def _move(self, source: str, target: str) -> None:
        fs, jpath = self._path(target)
        fs.mkdirs(jpath.getParent())
        if not fs.rename(self._path(source)[1], jpath):
            raise OSError(f"cannot move {source} to {target}")

    def _stored(self, folder: str) -> DataFrame:
        if not self._exists(folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder).select(*self.schema.fieldNames())

    def _put_in_place(self, waiting: str) -> None:
        """Exchange the partitions in ``waiting`` for the table's, which are kept there as ``_earlier``."""
        fs, root = self._path(waiting)
        names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
        for name in names:
            if name.startswith(f"{self.column}="):
                if self._exists(f"{self.folder}/{name}"):
                    self._move(f"{self.folder}/{name}", f"{waiting}/_earlier/{name}")
                self._move(f"{waiting}/{name}", f"{self.folder}/{name}")
        commit_run(self.spark, f"{waiting}/_applied")

    def finish(self) -> None:
        """Put rows in place that a stopped run has left waiting."""
        waiting = latest_complete(self.spark, f"{self.folder}/{_WAITING}")
        if waiting and not self._exists(f"{waiting}/_applied/_SUCCESS"):
            self._put_in_place(waiting)

    def read(self) -> DataFrame:
        self.finish()
        return self._stored(self.folder)

    def replace(self, rows: DataFrame, touched: list = (), gathered: bool = False) -> None:
        """Let ``rows`` be all rows of the partitions they fall in.

        ``touched`` names further partitions whose rows are all replaced; those that get none end empty.
        Rows are shuffled to give each partition few files, unless they are ``gathered`` by partition already.
        """
        self.finish()
        waiting = f"{self.folder}/{_WAITING}/{run_id()}"
        for value in touched:
            fs, place = self._path(f"{waiting}/{self.column}={_NULL_FOLDER if value is None else value}")
            fs.mkdirs(place)
        rows = rows.select(*self.schema.fieldNames())
        rows = rows if gathered else rows.hint("rebalance", self.column)
        rows.write.mode("append").partitionBy(self.column).parquet(waiting)
        self._put_in_place(waiting)


__all__ = ["among", "PartitionedTable"]

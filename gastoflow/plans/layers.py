"""Stored layers: Raw, Silver and Gold tables in a warehouse folder and catalog.

Every write goes to a new versioned folder ``{root}/{table}/run={run_id}``.
Publishing adds one small file to ``{root}/published`` that names the current
folder of every table, so all tables of a run change in a single step.  A run
that fails before that leaves the published tables exactly as they were, a
rerun publishes a complete new set (no duplicates), and no job ever deletes
data.  Tables are external Parquet tables in one catalog database per warehouse;
a new session registers them from the newest file.  One job publishes at a time.

That file may also say which input each table was built from, so that a job can
tell whether a stored table is still current.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.session import new_run_id, source_tag, warehouse_root

PUBLICATION = "number long, folders map<string, string>, inputs map<string, string>"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files under ``path``; no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Publication(NamedTuple):
    number: int
    folders: dict[str, str]
    inputs: dict[str, str]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self._register(self.published().folders)

    @classmethod
    def for_source(cls, spark: SparkSession, source: str) -> Warehouse:
        """The warehouse holding the layers built from one source folder."""
        tag = source_tag(source)
        return cls(spark, f"{warehouse_root(spark)}/gastoflow_{tag}", f"gastoflow_{tag}")

    def qualified(self, table: str) -> str:
        return f"{self.database}.{table}"

    def new_version_path(self, table: str, run_id: str | None = None) -> str:
        return f"{self.root}/{table}/run={run_id or new_run_id()}"

    def write_version(self, df: DataFrame, table: str, run_id: str) -> str:
        path = self.new_version_path(table, run_id)
        df.write.mode("errorifexists").parquet(path)
        return path

    def published(self) -> Publication:
        """The newest publication; number 0 before the first."""
        newest = read_or_empty(self.spark, f"{self.root}/published", PUBLICATION).orderBy(F.desc("number")).first()
        return Publication(newest["number"], newest["folders"], newest["inputs"] or {}) if newest else Publication(0, {}, {})

    def publish(self, paths: Mapping[str, str], inputs: Mapping[str, str] | None = None, withdraw: Iterable[str] = ()) -> None:
        """Make the given folders the current versions of their tables, all at once.

        ``inputs`` names what the tables were built from; a table published
        without it counts as built from something unknown.  Tables to
        ``withdraw`` are no longer published; their files stay.
        """
        last = self.published()
        known = {table: name for table, name in last.inputs.items() if table not in paths} | dict(inputs or {})
        folders = {table: folder for table, folder in last.folders.items() if table not in set(withdraw)} | dict(paths)
        entry = self.spark.createDataFrame([(last.number + 1, folders, known)], PUBLICATION)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        self._register(paths)
        for table in withdraw:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def _register(self, paths: Mapping[str, str]) -> None:
        """Point catalog tables at their folders; a table's description says which one it has."""
        for table, path in paths.items():
            name = self.qualified(table)
            if self.exists(table) and self.spark.catalog.getTable(name).description == path:
                self.spark.catalog.refreshTable(name)  # a stream may have added files
                continue
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(name, path=path, source="parquet", description=path)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))


def count_rows(spark: SparkSession, paths: dict[str, str], label: str) -> DataFrame:
    """Rows per written table; a table without rows counts 0."""
    parts = [spark.read.parquet(p).select(F.lit(t).alias("table_name")) for t, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counted = out.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(t,) for t in paths], "table_name string")
    return names.join(counted, "table_name", "left").select("table_name", F.coalesce("n", F.lit(0)).alias(label))

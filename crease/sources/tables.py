"""Reading the raw input tables and writing named tables.

Raw tables are Parquet files named after the table inside one folder.
Named tables live in a catalog namespace. Each replacement is written to a new
folder under the warehouse, and only then does the catalog point to it: other
sessions go on reading the files they know, and nothing is overwritten. A new
process whose catalog is empty finds the newest complete folder again.

Partitions are replaced in the same way: their new files go to a folder of
changes within the table's, and the catalog then points each partition there.
A process that ends at any time leaves every partition with all of its old or
all of its new rows.
"""

from __future__ import annotations

import json
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# Spark skips names that begin like this when it reads a folder's data.
_PROPERTIES = "_properties"
_CHANGES = "_changes"
# Properties that describe a partitioned table, in case it has no rows yet.
_COLUMNS, _PARTITIONED_BY = "crease.columns", "crease.partitioned_by"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _stamp() -> str:
    """An unused folder name that sorts behind all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Lakehouse:
    """A catalog namespace of tables that are created or wholly replaced.

    With ``resume`` off, ``open`` doesn't look for tables that only storage holds.
    """

    def __init__(self, spark: SparkSession, namespace: str = "cricket",
                 root: str | None = None, fmt: str = "parquet", resume: bool = True):
        self.spark = spark
        self.namespace = namespace
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.fmt = fmt
        self.resume = resume

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def location(self, name: str) -> str:
        return f"{self.root}/{self.namespace}.db/{name}"

    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`")

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Create or wholly replace table ``name`` with the rows of ``df``."""
        path = self._new_folder(name)
        df.write.format(self.fmt).save(path)
        self.ensure_namespace()
        self.forget(name)
        self.spark.catalog.createTable(f"{self.namespace}.{name}", path=path, source=self.fmt)
        return self.table(name)

    def _new_folder(self, name: str) -> str:
        """An unused folder for the next files of table ``name``."""
        return f"{self.location(name)}/{_stamp()}"

    def forget(self, name: str) -> None:
        """Take table ``name`` out of the catalog; its files stay, as their
        location was given explicitly."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def create_partitioned(self, df: DataFrame, name: str, partition_cols: list[str],
                           properties: dict[str, str] | None = None) -> None:
        """Create or wholly replace table ``name`` partitioned by ``partition_cols``.
        ``properties`` are recorded in the catalog and with the files."""
        path = self._new_folder(name)
        self.ensure_namespace()
        self.forget(name)
        (df.write.format(self.fmt).partitionBy(*partition_cols)
           .option("path", path).saveAsTable(f"{self.namespace}.{name}"))
        inner = [f for f in df.schema.fields if f.name not in partition_cols] + [df.schema[c] for c in partition_cols]
        properties = (properties or {}) | {_COLUMNS: T.StructType(inner).json(), _PARTITIONED_BY: ",".join(partition_cols)}
        (self.spark.createDataFrame(list(properties.items()), "key string, value string")
             .coalesce(1).write.json(f"{path}/{_PROPERTIES}"))
        self._set_properties(name, properties)

    def open(self, name: str) -> bool:
        """Whether table ``name`` has been written, by this process or an
        earlier one; a table that the catalog lacks is registered from storage."""
        if self.exists(name):
            return True
        path = self._stored(name) if self.resume else None
        if path is None:
            return False
        self.ensure_namespace()
        if not self._is_there(f"{path}/{_PROPERTIES}"):
            self.spark.catalog.createTable(f"{self.namespace}.{name}", path=path, source=self.fmt)
            return True
        rows = self.spark.read.schema("key string, value string").json(f"{path}/{_PROPERTIES}").collect()
        properties = {r["key"]: r["value"] for r in rows}
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in T.StructType.fromJson(json.loads(properties[_COLUMNS])))
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING {self.fmt} "
                       f"PARTITIONED BY ({properties[_PARTITIONED_BY]}) LOCATION '{path}'")
        self.spark.catalog.recoverPartitions(f"{self.namespace}.{name}")
        newest = {}
        for change in self._complete_folders(f"{path}/{_CHANGES}"):
            newest |= self._partition_folders(change)
        self._point_partitions(name, newest)
        self._set_properties(name, properties)
        return True

    def _hadoop(self, path: str):
        """A path and the file system that holds it."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at, at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _is_there(self, path: str) -> bool:
        at, files = self._hadoop(path)
        return files.exists(at)

    def _folders(self, path: str) -> list[str]:
        at, files = self._hadoop(path)
        return sorted(s.getPath().toString() for s in files.listStatus(at) if s.isDirectory()) if files.exists(at) else []

    def _complete_folders(self, path: str) -> list[str]:
        """The folders in ``path`` whose write came to its end, oldest first."""
        return [f for f in self._folders(path) if self._is_there(f"{f}/_SUCCESS")]

    def _stored(self, name: str) -> str | None:
        """The newest complete folder of table ``name``."""
        return next(reversed(self._complete_folders(self.location(name))), None)

    def _partition_folders(self, path: str) -> dict[str, str]:
        """The partitions written to ``path``, as ``column=value``, and their folders."""
        return {f.rsplit("/", 1)[1]: f for f in self._folders(path) if "=" in f.rsplit("/", 1)[1]}

    def _point_partitions(self, name: str, folders: dict[str, str]) -> None:
        """Make the catalog read each partition of ``name`` from its new folder."""
        table = self.qualified(name)
        have = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for partition, folder in folders.items():
            column, value = partition.split("=", 1)
            value = "null" if value == "__HIVE_DEFAULT_PARTITION__" else f"'{unquote(value)}'"
            change = "SET LOCATION" if partition in have else "LOCATION"
            self.spark.sql(f"ALTER TABLE {table} {'' if partition in have else 'ADD IF NOT EXISTS '}"
                           f"PARTITION (`{column}` = {value}) {change} '{folder}'")

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Replace only the partitions of ``name`` that ``df`` has rows for; the
        table has one partition column. Replacing the same partitions again
        gives the same table, so a replayed batch is harmless."""
        table = self.spark.table(self.qualified(name))
        rows = df.select(*(F.col(f.name).cast(f.dataType) for f in table.schema))
        where = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'").first()["data_type"]
        folder = f"{where}/{_CHANGES}/{_stamp()}"
        rows.write.format(self.fmt).partitionBy(self.get_property(name, _PARTITIONED_BY)).save(folder)
        self._point_partitions(name, self._partition_folders(folder))

    def _set_properties(self, name: str, properties: dict[str, str]) -> None:
        pairs = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({pairs})")

    def get_property(self, name: str, key: str) -> str | None:
        """A setting recorded with table ``name``, or None."""
        if not self.exists(name):
            return None
        rows = (self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}")
                .where(f"key = '{key}'").collect())
        return rows[0]["value"] if rows else None

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def table(self, name: str) -> DataFrame:
        """Read table ``name``, also one that another process has written;
        refreshes cached file listings first."""
        if self.open(name):
            self.spark.catalog.refreshTable(f"{self.namespace}.{name}")
        return self.spark.table(self.qualified(name))

    def row_count(self, name: str) -> int:
        return self.table(name).count()

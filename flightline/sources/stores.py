"""Relational tables the export is written to and read from.

Two stores share one interface:

* :class:`JdbcTable` is a table in an external relational database reached
  over JDBC (PostgreSQL in production).  Writes run in parallel batches, one
  connection per write partition; reads are split into parallel slices on a
  numeric column; queries are sent to the database and only their result
  comes back.
* :class:`CatalogTable` is a table of the Spark session's own catalog, stored
  as Parquet at a shared location.  It needs no database server and is what a
  cluster without one (or a test) uses; Spark SQL executes its queries.

``replace`` always overwrites, so rerunning an export leaves one copy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StoreError(RuntimeError):
    """A read, write or query against a store failed; the message names the table."""


@dataclass
class CatalogTable:
    """A table in the session catalog whose files live at ``location``."""

    spark: SparkSession
    table: str
    location: str

    def replace(self, df: DataFrame, num_partitions: int | None = None) -> None:
        """Overwrite the table's files, then register the table over them (or refresh it).

        Writing the files first and registering afterwards also works when an
        earlier session left files at the location that this session's catalog
        does not know yet.
        """
        out = df.repartition(num_partitions) if num_partitions else df
        try:
            out.write.mode("overwrite").parquet(self.location)
            if self.exists():
                self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{self.location}'")
                self.spark.catalog.refreshTable(self.table)
            else:
                self.spark.catalog.createTable(self.table, path=self.location, source="parquet")
        except Exception as err:
            raise StoreError(f"cannot replace table {self.table}: {err}") from err

    def exists(self) -> bool:
        return bool(self.spark.catalog.tableExists(self.table))

    def read(self, partition_column: str | None = None, num_slices: int | None = None) -> DataFrame:
        """The whole table.  File splits give the parallelism; no slicing column is needed."""
        if not self.exists():
            raise StoreError(f"table {self.table} does not exist")
        try:
            return self.spark.table(self.table)
        except Exception as err:
            raise StoreError(f"cannot read table {self.table}: {err}") from err

    def query(self, sql: str) -> DataFrame:
        """Run ``sql`` (which names the table) in Spark SQL and return its result."""
        if not self.exists():
            raise StoreError(f"query on table {self.table} failed: table does not exist")
        try:
            return self.spark.sql(sql)
        except Exception as err:
            raise StoreError(f"query on table {self.table} failed: {err}") from err


@dataclass
class JdbcTable:
    """A table in a relational database reached through a JDBC URL."""

    spark: SparkSession
    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000

    def _props(self, **extra) -> dict:
        props = {k: str(v) for k, v in self.properties.items()}
        props.update({k: str(v) for k, v in extra.items()})
        return props

    def replace(self, df: DataFrame, num_partitions: int | None = 8) -> None:
        """Drop and recreate the table from the DataFrame's schema, inserting in parallel batches."""
        props = self._props(batchsize=self.batch_size, numPartitions=num_partitions or 1)
        try:
            df.repartition(num_partitions or 1).write.jdbc(self.url, self.table, mode="overwrite", properties=props)
        except Exception as err:
            raise StoreError(f"cannot replace table {self.table}: {err}") from err

    def query(self, sql: str) -> DataFrame:
        """Send ``sql`` to the database; only its result rows come back."""
        try:
            return self.spark.read.format("jdbc").option("url", self.url).option("query", sql) \
                .options(**self._props()).load()
        except Exception as err:
            raise StoreError(f"query on table {self.table} failed: {err}") from err

    def read(self, partition_column: str = "FLIGHT_NUMBER", num_slices: int = 8) -> DataFrame:
        """Read the table in ``num_slices`` parallel slices split on a numeric column.

        The bounds come from one min/max query; Spark's first and last slices
        are open-ended and the first also takes nulls, so every row is read
        exactly once whatever the bounds or slice count.
        """
        try:
            q = f'SELECT min("{partition_column}") AS lo, max("{partition_column}") AS hi FROM {self.table}'
            bounds = self.query(q).first()
            lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
            if lo is None or hi is None or lo == hi:
                return self.spark.read.jdbc(self.url, self.table, properties=self._props())
            return self.spark.read.jdbc(self.url, self.table, column=partition_column, lowerBound=int(lo),
                                        upperBound=int(hi) + 1, numPartitions=num_slices,
                                        properties=self._props())
        except StoreError:
            raise
        except Exception as err:
            raise StoreError(f"cannot read table {self.table}: {err}") from err


def typed_like(df: DataFrame, schema) -> DataFrame:
    """Cast the columns read back from a store to ``schema`` (by name, in schema order)."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite",
               num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Write ``df`` to a database table (replaced by default), in parallel batched inserts."""
    if mode != "overwrite":
        props = {k: str(v) for k, v in (properties or {}).items()}
        props.update(batchsize=str(batch_size), numPartitions=str(num_partitions))
        try:
            df.write.jdbc(url, table, mode=mode, properties=props)
        except Exception as err:
            raise StoreError(f"cannot write table {table}: {err}") from err
        return
    JdbcTable(df.sparkSession, url, table, dict(properties or {}), batch_size).replace(df, num_partitions)

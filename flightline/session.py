"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's ``spark.checkpoint.dir``, else the folder set with ``setCheckpointDir``.
    Only when both are unset does it take a folder under the warehouse directory and register it;
    on a cluster that must be shared storage, so a path on the local disk is refused there.
    """
    context = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    conf = conf or context.getCheckpointDir()
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not context.master.startswith("local") and (warehouse.startswith("file:") or "://" not in warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf = warehouse.rstrip("/") + "/_flightline_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(conf)
    return conf.rstrip("/")


def keep_methods_compilable(spark: SparkSession) -> None:
    """Have Spark split generated methods that the JVM would not compile, unless the session chose a limit.

    Beyond 8,000 bytes of bytecode HotSpot interprets a method, which makes typing wide rows several times slower.
    """
    if spark.conf.get(_METHOD_LIMIT, None) is None:
        spark.conf.set(_METHOD_LIMIT, "8000")


def read_in_small_splits(spark: SparkSession) -> None:
    """Have one task read at most 16 MiB of files, unless the session chose a size.

    Flights take about 13 bytes each as Parquet but 300 in memory and 600 once enriched. Spark's own 128 MiB would
    give a task ten million rows to deduplicate or sort, more than its share of the memory.
    """
    if spark.conf.get(_SPLIT_BYTES, None) is None:
        spark.conf.set(_SPLIT_BYTES, str(16 << 20))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet to a fresh shared folder and read them back.

    What follows starts from the written files, also after an executor is lost.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

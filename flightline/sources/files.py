"""Raw inputs: Parquet or delimited text with a header row, typed by the reading rules.

A data folder holds one entry per table, ``<folder>/<name>.parquet`` or
``<folder>/<name>.csv``.  Delimited text is read with every column as text (no
type inference) and quoted fields may span lines; Parquet is read as stored.
Either way the reading rules of :mod:`flightline.functions.reading` then give
the fixed typed schema, so both deliveries of the same content give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightline import schema as S
from flightline.functions.reading import read_as
from flightline.session import keep_methods_compilable, read_in_small_splits


class InputMissingError(FileNotFoundError):
    """Raised when an input path does not exist or cannot be read; names the path."""


_FORMATS = ("parquet", "csv")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system the session uses.

    Sessions without a local JVM gateway (remote clients) cannot ask; the path
    is then taken to exist and a missing one surfaces as a read error naming it.
    """
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    except Exception:
        return True
    return bool(fs.exists(hpath))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Locate table ``name`` in ``data_dir``; error naming the path if absent.

    Looks for ``<name>.parquet``, ``<name>.csv`` and then a bare ``<name>``
    folder of Parquet files, in that order.
    """
    base = data_dir.rstrip("/")
    for candidate in [f"{base}/{name}.{fmt}" for fmt in _FORMATS] + [f"{base}/{name}"]:
        if _exists(spark, candidate):
            return candidate
    raise InputMissingError(f"input table '{name}' not found: {base}/{name}.parquet (or .csv, or a folder)")


def read_raw(spark: SparkSession, path: str, columns: list[str] | None = None,
             fmt: str | None = None, multiline: bool = True) -> DataFrame:
    """Read one delivered file (or folder of files) as delivered.

    Delimited text is read with a header row, every column as text, quoted fields
    spanning lines (``multiline``) and doubled quotes as escapes; ``columns`` is
    accepted for symmetry with typed readers and not needed for text.  A missing
    path raises :class:`InputMissingError` naming it.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith((".csv", ".txt")) else "parquet")
    if not _exists(spark, path):
        raise InputMissingError(f"input not found: {path}")
    try:
        if fmt == "csv":
            # Without inference every column is read as text under its header name;
            # the reading rules then give the fixed types by name.
            reader = spark.read.option("header", True).option("multiLine", multiline)
            df = reader.option("escape", '"').option("inferSchema", False).csv(path)
        else:
            df = spark.read.parquet(path)
    except Exception as err:  # the reader's own message is kept as the cause
        raise InputMissingError(f"cannot read input {path}: {err}") from err
    return normalize_headers(df)


def normalize_headers(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename delivered header spellings (such as ``IATA CODE``) to the column names used here."""
    mapping = {k: v for k, v in (aliases or S.KEY_HEADER_ALIASES).items() if k in df.columns}
    return df.withColumnsRenamed(mapping) if mapping else df


def apply_types(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """One projection applying the reading rule of every listed column, in schema order.

    A listed column absent from the input is null, so a file missing a column
    still gives the fixed schema.
    """
    keep_methods_compilable(df.sparkSession)
    read_in_small_splits(df.sparkSession)
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, type_name in fields:
        if name in present:
            cols.append(read_as(F.col(f"`{name}`"), type_name, present[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(S.struct_type([(name, type_name)])[0].dataType).alias(name))
    return df.select(*cols)


def _load(spark, source, fields, name, multiline=True):
    if isinstance(source, DataFrame):
        raw = source
    else:
        path = source if source.rstrip("/").endswith((".parquet", ".csv", ".txt")) else table_path(
            spark, source, name)
        raw = read_raw(spark, path, columns=[n for n, _ in fields], multiline=multiline)
    return apply_types(raw, fields)


def load_flights(spark: SparkSession, source, multiline: bool = True) -> DataFrame:
    """Flights in the fixed 20-column typed schema, one row per delivered row.

    ``source`` is a data folder, a file path, or an already-read raw DataFrame.
    Delimited text whose fields hold no line breaks can be read with
    ``multiline=False``: Spark then splits one large file over many tasks.
    """
    return _load(spark, source, S.FLIGHT_TYPES, "flights", multiline)


def load_flight_times(spark: SparkSession, source, multiline: bool = True) -> DataFrame:
    """Reports of flight times in their fixed typed schema, one row per delivered row."""
    return _load(spark, source, S.FLIGHT_TIME_TYPES, "flight_times", multiline)


def load_airports(spark: SparkSession, source) -> DataFrame:
    """Airport lookup with its key named ``IATA_CODE`` and its columns typed."""
    return _load(spark, source, S.AIRPORT_TYPES, "airports")


def load_airlines(spark: SparkSession, source) -> DataFrame:
    """Airline lookup with its key named ``IATA_CODE``; ``AIRLINE`` holds the name."""
    return _load(spark, source, S.AIRLINE_TYPES, "airlines")

"""The star join of flights to their origin, destination and airline.

The lookups are small and their size does not grow with the flights, so they
are broadcast and the fact table is never shuffled for the join.  The broadcast
is guarded: :func:`broadcast_if_bounded` checks the lookup's size first (the
size of its input files, or its row count) and only hints a broadcast below a
bound; above it the join stays a plain equi-join, which Spark plans as a
shuffle join (with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightline import schema as S
from flightline.functions.derived import day_part, is_long_haul

# Largest lookup broadcast to every executor.  A lookup read from files is
# bounded by the size of those files (cleaning only removes rows); a lookup
# built any other way is bounded by its row count.  Both bounds keep a
# broadcast far below Spark's broadcast limit and the driver's memory.
BROADCAST_MAX_INPUT_BYTES = 64 << 20
SURELY_SMALL_BYTES = 1 << 20  # input files that need no count of their rows
BROADCAST_MAX_ROWS = 2_000_000


def _input_bytes(df: DataFrame) -> int | None:
    """Total size of the files ``df`` reads, or None when it reads no files."""
    try:
        files = df.inputFiles()
        if not files:
            return None
        spark = df.sparkSession
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        total = 0
        for f in files:
            path = jvm.org.apache.hadoop.fs.Path(f)
            total += path.getFileSystem(conf).getFileStatus(path).getLen()
        return total
    except Exception:
        # No local JVM gateway (a remote client session): fall back to counting rows.
        return None


def broadcast_if_bounded(df: DataFrame, max_input_bytes: int = BROADCAST_MAX_INPUT_BYTES,
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only when its size is proven small.

    The input files are measured first, then the rows are counted.  Beyond the bound the frame
    is returned unhinted and Spark chooses a shuffle join, with adaptive skew
    handling.
    """
    return F.broadcast(df) if is_small(df, max_input_bytes, max_rows) else df


def is_small(df: DataFrame, max_input_bytes: int = BROADCAST_MAX_INPUT_BYTES, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a lookup stays within both bounds, of its input files and of its rows.

    Well-compressed files can hold many rows, so files of more than SURELY_SMALL_BYTES are counted as well.
    """
    size = _input_bytes(df)
    if size is not None and size <= SURELY_SMALL_BYTES:
        return True
    return (size is None or size <= max_input_bytes) and df.count() <= max_rows


def enrich_flights(clean_flights: DataFrame, clean_airports: DataFrame,
                   clean_airlines: DataFrame) -> DataFrame:
    """The wide enriched flight table (34 columns).

    Three inner joins against broadcast lookups, then the long-haul flag and
    the day part.  The airport lookup is size-checked once and the same frame
    serves both the origin and the destination role, so Spark builds and ships
    one airport broadcast for the two joins.  A flight whose origin,
    destination or airline code matches no lookup row vanishes; lookup keys
    are unique, so no join adds rows.
    """
    airports = broadcast_if_bounded(clean_airports)
    airlines = broadcast_if_bounded(clean_airlines)
    o, d, a = airports.alias("_o"), airports.alias("_d"), airlines.alias("_a")
    joined = clean_flights.alias("_f") \
        .join(o, F.col("_f.ORIGIN_AIRPORT") == F.col("_o.IATA_CODE"), "inner") \
        .join(d, F.col("_f.DESTINATION_AIRPORT") == F.col("_d.IATA_CODE"), "inner") \
        .join(a, F.col("_f.AIRLINE") == F.col("_a.IATA_CODE"), "inner")
    flight_cols = [F.col(f"_f.`{c}`").alias("Airline_Code" if c == "AIRLINE" else c) for c in S.FLIGHT_COLUMNS]
    role_cols = [F.col(f"_{r[0].lower()}.`{src}`").alias(f"{r}_{alias}")
                 for r in ("Origin", "Destination") for src, alias in S.AIRPORT_ROLE_FIELDS]
    airline_cols = [F.col("_a.IATA_CODE").alias("Airline_IATA_CODE"), F.col("_a.AIRLINE").alias("Airline_Name")]
    out = joined.select(*flight_cols, *role_cols, *airline_cols)
    return out.withColumns({
        "IS_LONG_HAUL": is_long_haul("DISTANCE"),
        "DAY_PART": day_part("DEPARTURE_HOUR"),
    }).select(*S.ENRICHED_COLUMNS)

"""The batch job: reports, the capped export to a relational table and the hours query on it.

The job runs in two tasks, as a scheduler would chain them: the first loads,
cleans and enriches the inputs, produces the reports and replaces the export
table; the second starts only after the first succeeded and queries the
exported table for flying hours per airline.

The export goes to a store (:mod:`flightline.sources.stores`): a JDBC table in
production, or by default a table of the session catalog kept under the
session's checkpoint folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightline import schema as S
from flightline.operators import cleaning, joins
from flightline.operators import reports as R
from flightline.operators.quality import counted_rows
from flightline.plans import quality, tables
from flightline.session import checkpoint_root, stored
from flightline.sources.stores import CatalogTable, StoreError, typed_like

log = logging.getLogger(__name__)

EXPORT_TABLE = "airlines_data"
EXPORT_ROWS = 10_000

# The flying-hours query the second task sends to the database holding the export.
EXPORTED_AIRLINE_HOURS_QUERY = """
SELECT "Airline_Name",
       SUM(CASE WHEN "DEPARTURE_HOUR" <= "ARRIVAL_HOUR" THEN "ARRIVAL_HOUR" - "DEPARTURE_HOUR"
                WHEN "DEPARTURE_HOUR" > "ARRIVAL_HOUR" THEN "ARRIVAL_HOUR" + 24 - "DEPARTURE_HOUR" END)
         AS hours_in_flights
FROM {table}
WHERE "CANCELLED" = 0
GROUP BY "Airline_Name"
"""


def default_store(spark: SparkSession, table: str = EXPORT_TABLE) -> CatalogTable:
    """The export table in the session catalog, stored under the shared checkpoint folder."""
    return CatalogTable(spark, table, f"{checkpoint_root(spark)}/tables/{table}")


def _catalog_sql(sql: str) -> str:
    # Spark SQL quotes identifiers with backticks.
    return sql.replace('"', "`")


def export_to_database(spark: SparkSession, data_dir: str, store=None, n: int = EXPORT_ROWS) -> DataFrame:
    """Replace the export table with the reproducible export slice and read it back."""
    store = store or default_store(spark)
    slice_ = R.export_slice(tables.enrich_flights(spark, data_dir), n)
    store.replace(slice_, num_partitions=8)
    return typed_like(store.read(), S.ENRICHED_SCHEMA)


def read_export_table(spark: SparkSession, store=None, partition_column: str = "FLIGHT_NUMBER",
                      num_slices: int = 8) -> DataFrame:
    """The export table read back in parallel slices; a missing table raises an error naming it."""
    store = store or default_store(spark)
    return typed_like(store.read(partition_column=partition_column, num_slices=num_slices), S.ENRICHED_SCHEMA)


def query_exported_hours(spark: SparkSession, store=None) -> DataFrame:
    """Flying hours per airline computed by the store over the exported table."""
    store = store or default_store(spark)
    sql = EXPORTED_AIRLINE_HOURS_QUERY.format(table=store.table)
    if isinstance(store, CatalogTable):
        sql = _catalog_sql(sql)
    out = store.query(sql)
    return out.select(F.col("Airline_Name").cast("string"), F.col("hours_in_flights").cast("double"))


@dataclass
class BatchResult:
    """What the export task produced: stage counts, the reports and the exported rows."""

    counts: DataFrame
    reports: dict
    export: DataFrame


def flight_reports_task(spark: SparkSession, data_dir: str, store=None, n: int = EXPORT_ROWS,
                        reports_dir: str | None = None) -> BatchResult:
    """First task: load, clean, enrich, report, and replace the export table.

    The flights are read, typed and deduplicated once and kept as Parquet in the shared folder. Stage counts,
    reports and the export start from that copy and read only the columns they need; what remains to be done
    for them, filling and the joins to the lookups, needs no shuffle. The four reports by airline, airport or day part
    share one pass, which groups the flights by each of them. Counts, reports and chart data are written below
    ``reports_dir``, one folder each, replacing those of earlier runs. The export comes last, so a report that fails
    leaves the earlier export in place.
    """
    store = store or default_store(spark)
    reports_dir = reports_dir or f"{checkpoint_root(spark)}/reports"
    counted = stored(counted_rows(tables.load_flights(spark, data_dir)), "distinct-flights")
    clean = cleaning.fill_numeric_nulls(cleaning.drop_blank_rows(counted.drop("_copies")))
    airports, airlines = tables.clean_airports(spark, data_dir), tables.clean_airlines(spark, data_dir)
    enriched = joins.enrich_flights(clean, airports, airlines)
    grouped = stored(R.grouped_flights(enriched), "grouped-flights")
    reports = {
        "cleaning_funnel": quality.cleaning_funnel(spark, data_dir, counted),
        "top_delayed_airlines": R.top_delayed_airlines(grouped, grouped=True),
        "airport_cancellation_rate": R.airport_cancellation_rate(grouped, grouped=True),
        "top_cancellation_airports": R.top_cancellation_airports(grouped, grouped=True),
        "long_haul_listing": R.long_haul_listing(enriched),
        "day_part_listing": R.day_part_listing(enriched),
        "day_part_early_counts": R.day_part_delay_counts(grouped, "early", grouped=True),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{reports_dir}/{name}")
        reports[name] = spark.read.schema(report.schema).parquet(f"{reports_dir}/{name}")
    counts = reports.pop("cleaning_funnel")
    for row in counts.collect():
        log.info("rows %s/%s: %d", row.table_name, row.stage, row.row_count)
    store.replace(R.export_slice(enriched, n, grouped=grouped), num_partitions=8)
    return BatchResult(counts, reports, typed_like(store.read(), S.ENRICHED_SCHEMA))


def flight_reports_export(spark: SparkSession, data_dir: str, store=None, n: int = EXPORT_ROWS) -> DataFrame:
    """The main batch job's export: at most ``n`` enriched rows, written to the export table."""
    return flight_reports_task(spark, data_dir, store, n).export


def exported_airline_hours(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Both tasks in order: export, then flying hours per airline queried from the export.

    The second task starts only when the first returned without error.
    """
    store = store or default_store(spark)
    flight_reports_task(spark, data_dir, store)
    try:
        return query_exported_hours(spark, store)
    except StoreError:
        raise
    except Exception as err:
        raise StoreError(f"query on table {store.table} failed: {err}") from err


def _laid_out_by_date(rows: DataFrame, num_files: int) -> DataFrame:
    return rows.repartitionByRange(num_files, F.col("DATE"), F.xxhash64(*rows.columns))


def enriched_by_date(spark: SparkSession, data_dir: str, num_files: int) -> DataFrame:
    """The enriched flights, range-partitioned on (DATE, row hash).

    Joins to broadcast lookups keep the partitions, so the flights are laid out before they get the lookups' columns,
    which would triple the shuffled data. Lookups too large for that are joined first.
    """
    flights = tables.clean_flights(spark, data_dir)
    airports, airlines = tables.clean_airports(spark, data_dir), tables.clean_airlines(spark, data_dir)
    if joins.is_small(airports) and joins.is_small(airlines):
        return joins.enrich_flights(_laid_out_by_date(flights, num_files), airports, airlines)
    return _laid_out_by_date(joins.enrich_flights(flights, airports, airlines), num_files)


def write_enriched_partitioned(spark: SparkSession, data_dir: str, output: str | None = None,
                               num_files: int | None = None, max_rows_per_file: int = 5_000_000) -> DataFrame:
    """Write the enriched flights as Parquet partitioned by DATE, replacing earlier output.

    Rows are range-partitioned on (DATE, row hash) before the write.  The
    range boundaries come from a sample, so a date holding a large share of
    the rows is split over as many tasks as its size needs, while a small date
    stays in one task and one file; files are further capped at
    ``max_rows_per_file`` rows.  ``num_files`` defaults to the session's
    shuffle partition count.  Returns the folder read back with the enriched
    schema.
    """
    output = output or f"{checkpoint_root(spark)}/enriched_flights_by_date"
    num_files = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = enriched_by_date(spark, data_dir, num_files)
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", max_rows_per_file) \
        .partitionBy("DATE").parquet(output)
    back = spark.read.schema(S.ENRICHED_SCHEMA).parquet(output)
    return back.select(*S.ENRICHED_COLUMNS)

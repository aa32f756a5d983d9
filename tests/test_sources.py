"""Reading delivered files: delimited text and Parquet give the same rows; errors name what failed."""

import os

import pytest

from flightline import schema as S
from flightline.plans import reports, tables
from flightline.sources import files
from flightline.sources.stores import CatalogTable, JdbcTable, StoreError
from tests.helpers import frame_rows, rows_equal


def test_csv_and_parquet_give_same_rows(spark, sf_small, scratch):
    out = os.path.join(scratch, "csv-copy")
    raw = files.read_raw(spark, files.table_path(spark, sf_small, "flights"))
    raw.write.mode("overwrite").option("header", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    from_csv = files.load_flights(spark, files.read_raw(spark, out, columns=S.FLIGHT_COLUMNS, fmt="csv"))
    assert rows_equal(frame_rows(from_csv), frame_rows(tables.load_flights(spark, sf_small)))


def test_quoted_newline_and_spaced_header(spark, scratch):
    path = os.path.join(scratch, "airports.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up airport rows for the test: a quoted newline, doubled quotes and a spaced key header.
        fh.write('IATA CODE,Airport,City,Latitude,Longitude\n')
        fh.write('XAA,"Port ""A"", north","Two\nLines",1.5,2.5\n')
        fh.write('\n')
        fh.write('XBB,Port B,Bee,3.0,-4.0\n')
    df = files.load_airports(spark, path)
    rows = sorted(frame_rows(df))
    assert df.columns == S.AIRPORT_COLUMNS
    assert rows == [("XAA", 'Port "A", north', "Two\nLines", 1.5, 2.5), ("XBB", "Port B", "Bee", 3.0, -4.0)]


def test_missing_input_names_path(spark, scratch):
    missing = os.path.join(scratch, "nowhere", "flights.csv")
    with pytest.raises(files.InputMissingError, match="nowhere"):
        files.load_flights(spark, missing)
    with pytest.raises(files.InputMissingError, match="flights"):
        tables.load_flights(spark, os.path.join(scratch, "empty-folder"))


def test_store_errors_name_table(spark, scratch):
    store = CatalogTable(spark, "no_such_export", os.path.join(scratch, "no_such_export"))
    with pytest.raises(StoreError, match="no_such_export"):
        store.read()
    with pytest.raises(StoreError, match="no_such_export"):
        store.query("SELECT * FROM no_such_export")
    # No driver is registered for this URL, so the read fails before any connection is tried.
    jdbc = JdbcTable(spark, "jdbc:nodriver://localhost/db", "airlines_data")
    with pytest.raises(StoreError, match="airlines_data"):
        jdbc.read().collect()


def test_catalog_store_replaces(spark, sf_small, scratch):
    store = CatalogTable(spark, "replace_check", os.path.join(scratch, "replace_check"))
    df = tables.clean_airlines(spark, sf_small)
    store.replace(df)
    store.replace(df)
    assert store.read().count() == df.count()


def test_csv_data_folder_matches_parquet(spark, sf_small, scratch):
    folder = os.path.join(scratch, "csv-folder")
    for name in ["flights", "airports", "airlines"]:
        df = files.read_raw(spark, files.table_path(spark, sf_small, name))
        if name != "flights":
            # Lookup files arrive with a spaced key header.
            df = df.withColumnRenamed("IATA_CODE", "IATA CODE")
        df.write.mode("overwrite").option("header", True).option("escape", '"') \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
            .csv(os.path.join(folder, f"{name}.csv"))
    from_csv = tables.enrich_flights(spark, folder)
    from_parquet = tables.enrich_flights(spark, sf_small)
    assert from_csv.schema == from_parquet.schema
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0
    assert rows_equal(frame_rows(reports.top_delayed_airlines(spark, folder)),
                      frame_rows(reports.top_delayed_airlines(spark, sf_small)), ordered=True)


def test_bare_folder_of_parquet(spark, sf_small, scratch):
    folder = os.path.join(scratch, "bare-folders")
    for name in ["flights", "airports", "airlines"]:
        files.read_raw(spark, files.table_path(spark, sf_small, name)).write.mode("overwrite") \
            .parquet(os.path.join(folder, name))
    assert files.table_path(spark, folder, "flights").endswith("/flights")
    assert tables.enrich_flights(spark, folder).count() == tables.enrich_flights(spark, sf_small).count()


def test_jdbc_options_and_write_errors(spark, sf_small):
    from flightline.sources.stores import write_jdbc
    store = JdbcTable(spark, "jdbc:nodriver://localhost/db", "airlines_data", {"user": "reader"}, batch_size=500)
    props = store._props(numPartitions=4)
    assert props == {"user": "reader", "numPartitions": "4"}
    df = tables.clean_airlines(spark, sf_small)
    # No driver is registered for this URL, so the write fails before any connection is tried.
    with pytest.raises(StoreError, match="airlines_data"):
        write_jdbc(df, "jdbc:nodriver://localhost/db", "airlines_data")


def test_one_task_reads_a_bounded_part_of_the_flights(spark, sf_small):
    limit = "spark.sql.files.maxPartitionBytes"
    fresh, chosen = spark.newSession(), spark.newSession()
    chosen.conf.set(limit, "1048576")
    for session in (fresh, chosen):
        tables.load_flights(session, sf_small)
    assert int(fresh.conf.get(limit)) == 16 << 20
    assert chosen.conf.get(limit) == "1048576"

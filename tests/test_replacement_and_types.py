"""Outputs that replace earlier ones, lookups with odd values, and lossless typing."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from flightline import schema as S
from flightline.functions.reading import read_as
from flightline.operators import cleaning, models
from flightline.operators import network as NET
from flightline.plans import export, quality, tables
from flightline.sources.stores import CatalogTable


def test_long_chain_of_airports_is_one_component(spark):
    links = [(f"A{k:02d}", f"A{k + 1:02d}", 1) for k in range(12)]
    routes = spark.createDataFrame(links, "src string, dst string, flights bigint")
    found = NET.connected_components(spark, routes).collect()
    assert {row.component_id for row in found} == {"A00"} and len(found) == 13


def test_nan_coordinate_keeps_the_airport(spark):
    rows = [("AAA", float("nan")), ("BBB", None), ("CCC", 1.0)]
    kept = cleaning.drop_incomplete_rows(spark.createDataFrame(rows, "IATA_CODE string, Latitude double"))
    assert {row.IATA_CODE for row in kept.collect()} == {"AAA", "CCC"}


def test_stored_numbers_convert_only_without_loss(spark):
    rows = spark.createDataFrame([(7.5,), (7.0,), (None,), (float("nan"),)], "x double")
    found = rows.select(read_as("x", "int", rows.schema["x"].dataType).alias("x")).collect()
    assert [row.x for row in found] == [None, 7, None, None]


def test_recent_months_skip_months_without_flights(spark):
    rows = [(datetime.date(2025, month, 5),) for month in (1, 2, 3, 6, 12)]
    flights = spark.createDataFrame(rows, "DATE date")
    train, test = models.split_recent_months(flights, 3)
    assert {row.DATE.month for row in test.collect()} == {3, 6, 12}
    assert {row.DATE.month for row in train.collect()} == {1, 2}
    with pytest.raises(ValueError, match="before the last 3 months"):
        models.split_recent_months(flights.where(F.month("DATE") > 2), 3)


def test_partitioned_output_is_replaced_under_dynamic_overwrite(spark, sf_small, scratch):
    target = os.path.join(scratch, "by-date")
    spark.range(1).select(F.lit("x").alias("TAIL_NUMBER"), F.lit("1999-01-01").alias("DATE")).write.partitionBy("DATE").parquet(target)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        back = export.write_enriched_partitioned(spark, sf_small, target)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert back.where("DATE = '1999-01-01'").isEmpty()


def test_catalog_table_follows_a_changed_location(spark, scratch):
    for rows in (3, 7):
        table = CatalogTable(spark, "moved_table", os.path.join(scratch, f"moved-{rows}"))
        table.replace(spark.range(rows))
        assert table.read().count() == rows


def test_reports_are_written_and_a_failing_one_keeps_the_export(spark, sf_small, scratch, monkeypatch):
    store = CatalogTable(spark, "reports_export", os.path.join(scratch, "reports-export"))
    target = os.path.join(scratch, "reports")
    result = export.flight_reports_task(spark, sf_small, store, n=50, reports_dir=target)
    assert len(result.reports) == 6
    for name in result.reports:
        assert not spark.read.parquet(f"{target}/{name}").isEmpty()

    def fail(*_):
        raise RuntimeError("no report")

    monkeypatch.setattr(export.R, "long_haul_listing", fail)
    with pytest.raises(RuntimeError, match="no report"):
        export.exported_airline_hours(spark, sf_small, store)
    assert store.read().count() == 50


def test_quarantine_job_replaces_both_tables(spark, sf_small):
    for _ in range(2):
        bad = quality.quarantine_bad_flights(spark, sf_small)
    accepted = spark.read.parquet(f"{quality.checkpoint_root(spark)}/accepted_flights")
    assert accepted.columns == S.FLIGHT_COLUMNS
    assert accepted.count() + bad.count() == tables.load_flights(spark, sf_small).count()

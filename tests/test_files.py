"""Landed files: classification, CSV parsing, typing, quarantine and the national sheet."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from emberline.operators.conform import resolve_country_names
from emberline.sources import landing
from emberline.sources.national_totals import national_totals_long

LANDED = "path string, size_bytes bigint, modified_time timestamp_ntz, content string"


def _files(spark, items):
    rows = [(p, len(c.encode()), datetime(2025, 1, i + 1), c) for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, LANDED)


def test_manifest_classification(spark):
    paths = [
        "landing/climate_trace/power/grid_country_emissions_v5_6_0.csv",
        "landing/climate_trace/power/grid_emissions_sources_v5_6_0.csv",
        "landing/climate_trace/power/grid_emissions_sources_ownership.csv",
        "landing/climate_trace/power/grid_emissions_sources_confidence_v5_6_0.csv",
        "landing/climate_trace/power/grid_country_emissions_v5_7_0.csv",
        "landing/climate_trace/power/notes.csv",
        "landing/climate_trace/Power/grid_emissions_sources_v5_6_0.csv",
        "landing/climate_trace/power/old/grid_emissions_sources_v5_6_0.csv",
    ]
    m = {r["path"]: r for r in landing.file_manifest(_files(spark, [(p, "a\n") for p in paths])).collect()}
    assert m[paths[0]]["target_table"] == "ct_power_country"
    assert m[paths[1]]["target_table"] == "ct_power_sources"
    assert m[paths[2]]["target_table"] == "ct_power_ownership"
    assert m[paths[3]]["target_table"] == "ct_power_confidence"
    assert [m[p]["status"] for p in paths[4:]] == ["unrecognized", "unrecognized", "outside", "outside"]


def test_size_limit(spark):
    f = _files(spark, [("landing/climate_trace/waste/a_emissions_sources_v5_6_0.csv", "x" * 10),
                       ("landing/climate_trace/waste/b_emissions_sources_v5_6_0.csv", "x" * 11)])
    m = {r["file_name"]: r["status"] for r in landing.file_manifest(f, max_bytes=10).collect()}
    assert m == {"a_emissions_sources_v5_6_0.csv": "load", "b_emissions_sources_v5_6_0.csv": "too_large"}


def test_csv_load_aligns_types_and_quarantines(spark, tmp_path):
    first = (' Source-ID ,Source Name, Start Time ,Emissions Quantity,a * b\n'
             '1,"Plant, ""North""",2020-01-01 00:00:00,1.5,x\n'
             '2,"two\nlines\there",2020-02-01 00:00:00,NA,y\n'
             '3,None,2020-03-01 00:00:00,,z\n')
    second = 'emissions_quantity,source_id\n4.0,5\n'
    bad = 'source_id,emissions_quantity\n7,abc\n8,1.0\n'
    files = _files(spark, [
        ("landing/climate_trace/power/a_emissions_sources_v5_6_0.csv", first),
        ("landing/climate_trace/power/b_emissions_sources_v5_6_0.csv", second),
        ("landing/climate_trace/power/c_emissions_sources_v5_6_0.csv", bad),
    ])
    manifest = landing.file_manifest(files)
    report, quarantine = landing.load_landed_tables(
        files, manifest, table_path=lambda t: str(tmp_path / "raw" / t),
        staging_path=lambda t: str(tmp_path / "staging" / t))
    status = {r["source_file"]: (r["rows_loaded"], r["status"]) for r in report.collect()}
    assert status == {
        "a_emissions_sources_v5_6_0.csv": (3, "loaded"),
        "b_emissions_sources_v5_6_0.csv": (1, "loaded"),
        "c_emissions_sources_v5_6_0.csv": (0, "quarantined"),
    }
    assert quarantine.first()["failed_columns"] == ["emissions_quantity"]
    raw = spark.read.parquet(str(tmp_path / "raw" / "ct_power_sources"))
    types = dict(raw.dtypes)
    assert types["source_id"] == "bigint" and types["emissions_quantity"] == "double"
    assert types["start_time"] == "timestamp_ntz" and "a___b" in types
    rows = {r["source_id"]: r for r in raw.collect()}
    assert rows[1]["source_name"] == 'Plant, "North"'
    assert rows[2]["source_name"] == "two lines here" and rows[2]["emissions_quantity"] is None
    assert rows[3]["source_name"] is None and rows[5]["emissions_quantity"] == 4.0
    assert rows[5]["source_name"] is None


def test_wide_sheet_rows(spark):
    text = ("National totals in MtCO2\n,Arcadia,St. Brendan\n2019,9.5,\n2020,10,unknown\n"
            "2021,0,-1.5\nSource: invented,,\n")
    files = _files(spark, [("landing/global_carbon_project/export_emissions.csv", text)])
    got = sorted(tuple(r) for r in landing.wide_sheet_rows(files).collect())
    assert got == [(2019, "Arcadia", 9.5), (2020, "Arcadia", 10.0), (2021, "Arcadia", 0.0),
                   (2021, "St. Brendan", -1.5)]


def test_national_sheet_table(spark):
    sheet = spark.createDataFrame([
        (0, "Year", "Arcadia", "St. Brendan"),
        (1, "2019", "9.5", None),
        (2, "2020", "10", "unknown"),
        (3, "2021", "0", "-1.5"),
        (4, "2022", "NaN", "inf"),
        (5, "Source: invented", None, None),
    ], "line bigint, c000 string, c001 string, c002 string")
    got = sorted(tuple(r) for r in national_totals_long(sheet).collect())
    assert got == [(2019, "Arcadia", 9.5), (2020, "Arcadia", 10.0), (2021, "Arcadia", 0.0),
                   (2021, "St. Brendan", -1.5)]


def test_schema_drift(spark):
    """Columns against the oldest file of the table; a column without values has no type to differ in."""
    name = "landing/climate_trace/power/{}_country_emissions_v5_6_0.csv"
    files = _files(spark, [
        (name.format("a"), "iso3_country,Flag,note,emissions_quantity\nXAA,1,x,2.5\n"),
        (name.format("b"), "ISO3 country,flag,emissions_quantity,extra\nXAA,y,oops,\n"),
        (name.format("c"), "note,flag,iso3_country,emissions_quantity\n,,XAB,\n"),
    ])
    found = landing.schema_drift(files, landing.file_manifest(files))
    assert sorted(tuple(row)[2:] for row in found.where("path like '%/b_%'").collect()) == [
        ("extra", "added", None, "empty"), ("flag", "retyped", "bigint", "string"), ("note", "missing", "string", None)]
    assert found.where("path not like '%/b_%'").count() == 0


def test_country_names(spark):
    """The first step with a code decides: equal name, alias, then the name without accents and the like."""
    lookup = spark.createDataFrame([("Ayland", "XAA"), ("Côte Bee", "XBB"), ("Twin", "XT1"), ("twin", "XT2"), ("Dee, Rep.", "XDD")],
                                   "country string, iso3_code string")
    aliases = spark.createDataFrame([("The Bees ", "XBB"), ("Both", "X1"), ("both", "X2"), ("Ayland", "XZZ")],
                                    "alias string, iso3 string")
    names = ["Ayland", "the bees", "Both", "Cote Bee", "TWIN", "Nowhere", "Twin"]
    found = resolve_country_names(spark.createDataFrame([(n,) for n in names], "country_name string"), lookup, aliases)
    assert {row.country_name: tuple(row)[1:] for row in found.collect()} == {
        "Ayland": ("XAA", "exact"), "the bees": ("XBB", "alias"), "Both": (None, "ambiguous"),
        "Cote Bee": ("XBB", "normalized"), "TWIN": (None, "ambiguous"), "Nowhere": (None, "unmatched"), "Twin": ("XT1", "exact")}

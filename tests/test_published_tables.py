"""Tables that outlive a run: merges, replacements, landed files of any form, and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from emberline.operators import quality as operators_quality
from emberline.plans import facilities, landing as landing_jobs, quality, sectors
from emberline.session import workspace
from emberline.sources import landing
from emberline.sources.sinks import replace_table
from test_files import _files

SOURCES = "landing/climate_trace/power/{}_emissions_sources_v5_6_0.csv"


def test_merge_takes_new_files_of_a_merged_year(spark, sf001, tmp_path):
    folder, target = str(tmp_path / "in"), str(tmp_path / "table")
    rows = spark.read.parquet(f"{sf001}/source_emissions.parquet").limit(500).dropDuplicates(["source_id"])
    rows = rows.withColumn("emissions_quantity", F.lit(1.0)).checkpoint()
    rows.coalesce(1).write.parquet(f"{folder}/source_emissions.parquet")
    assert facilities.facility_emissions_upsert(spark, folder, target).count() == rows.count()
    before = month_files(target)
    month = rows.groupBy(F.trunc("start_time", "month").alias("month")).count().where("count >= 3").first().month
    later = rows.where(F.trunc("start_time", "month") == month).limit(3).withColumn("emissions_quantity", F.lit(2.0)).withColumn(
        "modified_date", F.expr("modified_date + interval 1 minute"))
    later.coalesce(1).write.mode("append").parquet(f"{folder}/source_emissions.parquet")
    after = []
    for _ in range(2):
        merged = facilities.facility_emissions_upsert(spark.newSession(), folder, target)
        assert merged.count() == rows.count()
        assert merged.where("emissions_quantity = 2").count() == 3
        after.append(month_files(target))
    assert [name for name in after[0] if after[0][name] != before[name]] == [f"month={month:%Y-%m}"]
    assert after[0] == after[1]


def month_files(table: str) -> dict[str, list[str]]:
    return {name: sorted(os.listdir(os.path.join(table, name))) for name in os.listdir(table) if "=" in name}


def test_each_folder_has_its_own_merged_table(spark, data_root):
    for scale in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_root, scale)
        merged = facilities.facility_emissions_upsert(spark, folder)
        assert merged.count() == sectors.current_facilities(spark, folder).count()


def test_replaced_table_keeps_no_old_partition(spark, tmp_path):
    rows = spark.range(6).withColumn("part", F.col("id") % 3)
    replace_table(rows, str(tmp_path / "t"), ["part"])
    assert replace_table(rows.where("id = 1"), str(tmp_path / "t"), ["part"]).count() == 1


def test_star_schema_and_split_after_smaller_data(spark, data_root):
    for scale in ("sf0.01", "sf0.001"):
        folder = os.path.join(data_root, scale)
        fact = facilities.emissions_star_schema(spark, folder)
        for table, key in (("dim_locations", "location_id"), ("dim_sources", "source_dim_id")):
            known = spark.read.parquet(workspace(spark, "star", table))
            assert fact.where(f"{key} is not null").join(known, key, "left_anti").count() == 0
        split = quality.enforce_schema_split(spark, folder)
        assert split.count() == spark.read.parquet(f"{folder}/source_emissions.parquet").count()
        assert split.where("(status = 'rejected') <> (reason is not null)").count() == 0


def test_landed_files_of_any_form(spark, tmp_path, monkeypatch):
    files = _files(spark, [
        (SOURCES.format("long"), "source_id,source_name,x.y\n1," + "n" * 200_000 + ",dot\n"),
        (SOURCES.format("plain"), "source_id\n2\n3\n"),
    ])
    report, _ = landing.load_landed_tables(
        files, landing.file_manifest(files), table_path=lambda t: str(tmp_path / "raw" / t),
        staging_path=lambda t: str(tmp_path / "staging" / t))
    assert sorted(row.rows_loaded for row in report.collect()) == [1, 2]
    assert spark.read.parquet(str(tmp_path / "raw" / "ct_power_sources")).count() == 3


def test_unreadable_rest_of_a_file_is_reported(monkeypatch):
    monkeypatch.setattr(landing.csv, "reader", lambda lines: _broken())
    assert [n for n, _ in landing._numbered_records("a\nb", 0)] == [0, landing.UNREADABLE]


def _broken():
    yield ["a"]
    raise landing.csv.Error("broken")


def test_resolved_mart_gives_renamed_countries_their_values(spark, sf001):
    plain, resolved = (job(spark, sf001) for job in (sectors.country_year_mart, sectors.country_year_mart_resolved))
    assert resolved.columns == plain.columns and resolved.count() == plain.count()
    codes = quality.resolve_country_names(spark, sf001).select("country_name", F.col("iso3").alias("code"))
    assert resolved.join(codes, "country_name").where("not iso3 <=> code").count() == 0
    assert resolved.where("population is not null").count() > plain.where("population is not null").count()
    key = ["country_name", "emission_year", "iso3"]
    both = plain.join(resolved, key)
    for column in ("population", "wb_co2_kt", "power_emission_tonnes", "power_facility_count"):
        assert both.where(plain[column].isNotNull() & ~plain[column].eqNullSafe(resolved[column])).count() == 0


def test_publication_gate(spark, sf001):
    published = landing_jobs.publish_landed_emissions(spark, sf001).collect()
    gate = {row.target_table: row.passed for row in
            spark.read.parquet(workspace(spark, "published", "_gate")).collect()}
    for row in published:
        assert gate[f"ct_{row.sector}_sources"] and row.tonnes >= 0 and row.facilities > 0
    assert landing_jobs.publish_landed_emissions(spark, sf001).count() == len(published) > 0
    assert landing_jobs.publish_landed_emissions(spark, sf001, max_null_rate=-1).count() == 0
    table = workspace(spark, "published", "facility_emissions")
    assert spark.read.schema("tonnes double").parquet(table).count() == 0


def test_audit_of_landed_rows(spark, sf001):
    found = landing_jobs.landed_rows_audit(spark, sf001)
    landed = landing_jobs._landed_facilities(spark, sf001, landing_jobs.AUDITED_COLUMNS).drop("target_table").checkpoint()
    stored = spark.read.parquet(f"{sf001}/source_emissions.parquet").select(*(
        F.nanvl(name, F.lit(None).cast("double")).alias(name) if kind == "double" else
        F.regexp_replace(name, r"[\t\n]", " ").alias(name) if kind == "string" else F.col(name)
        for name, kind in landing_jobs.AUDITED_COLUMNS.items())).checkpoint()
    sums = found.agg(*(F.sum(f"{name}_rows") for name in ("landed", "stored", "missing", "surplus"))).first()
    missing, surplus = landed.exceptAll(stored), stored.exceptAll(landed)
    assert tuple(sums) == (landed.count(), stored.count(), missing.count(), surplus.count()) and sums[0] > 0
    for name, rows in (("missing", missing), ("surplus", surplus)):
        written = spark.read.parquet(workspace(spark, "audit", f"{name}_rows"))
        assert written.exceptAll(rows).count() == rows.exceptAll(written).count() == 0


def test_copies_are_compared_one_by_one(spark):
    landed, stored = (spark.createDataFrame([(x,) for x in rows], "x int") for rows in ([1, 1, 1, 2, None], [1, 3, 3, None, None]))
    rows = {row.x: tuple(row)[1:] for row in operators_quality.compare_copies(landed, stored).collect()}
    assert rows == {1: (3, 1, 2, 0), 2: (1, 0, 1, 0), 3: (0, 2, 0, 2), None: (1, 2, 0, 1)}

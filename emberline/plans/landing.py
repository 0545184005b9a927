"""Jobs for landed files: manifest, typed raw tables, drift and the national sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.columns import clean_text, nan_to_null
from emberline.operators import quality
from emberline.session import checkpoint_root, workspace
from emberline.sources import landing
from emberline.sources.catalog import RawTables
from emberline.sources.sinks import replace_table

NATIONAL_SHEET_SUFFIX = "global_carbon_project/export_emissions.csv"


def landing_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with its target raw table, or the reason it is skipped."""
    return landing.file_manifest(RawTables(spark, folder).landing_files, max_bytes=landing.LARGEST_FILE_BYTES)


def climate_trace_landing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load recognised sector files into raw tables; quarantine failing files whole.

    Raw tables are replaced on each run; quarantined files are listed with
    their failing columns in a quarantine table. Returns rows loaded per file.
    """
    files = RawTables(spark, folder).landing_files
    manifest = landing.file_manifest(files, max_bytes=landing.LARGEST_FILE_BYTES)
    report, quarantine = landing.load_landed_tables(
        files, manifest,
        table_path=lambda t: workspace(spark, "raw", t),
        staging_path=lambda t: workspace(spark, "staging", "landing", t),
    )
    replace_table(quarantine, workspace(spark, "raw", "_quarantine"))
    return replace_table(report, workspace(spark, "raw", "_load_audit"))


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    files = RawTables(spark, folder).landing_files
    return landing.schema_drift(files, landing.file_manifest(files, max_bytes=landing.LARGEST_FILE_BYTES))


def gcp_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The landed wide national sheet as rows; replaces the raw national totals table."""
    files = RawTables(spark, folder).landing_files.filter(
        F.col("path").endswith(NATIONAL_SHEET_SUFFIX)
    )
    return replace_table(landing.wide_sheet_rows(files), workspace(spark, "raw", "gcp_emissions"))


PUBLISHED_COLUMNS = {"iso3_country": "string", "gas": "string", "start_time": "timestamp_ntz",
                     "emissions_quantity": "double", "source_id": "bigint", "_source_file": "string"}


AUDITED_COLUMNS = {"source_id": "bigint", "source_name": "string", "iso3_country": "string", "sector": "string",
                   "subsector": "string", "gas": "string", "start_time": "timestamp_ntz", "end_time": "timestamp_ntz",
                   "emissions_quantity": "double", "capacity": "double", "capacity_units": "string", "lat": "double",
                   "lon": "double"}


def _landed_facilities(spark: SparkSession, folder: str, columns: dict[str, str]) -> DataFrame:
    """Load the landed files; return ``target_table`` and ``columns`` of all facility tables."""
    loaded = climate_trace_landing_load(spark, folder).filter(F.col("target_table").endswith("_sources"))
    names = sorted(row[0] for row in loaded.select("target_table").distinct().collect())
    rows = spark.createDataFrame([], "target_table string, " + ", ".join(
        f"{name} {kind}" for name, kind in columns.items()))
    for name in names:
        table = spark.read.parquet(workspace(spark, "raw", name))
        rows = rows.unionByName(table.select(F.lit(name).alias("target_table"), *(
            (F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items())))
    return rows


def landed_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare landed facility rows with the stored table, copy by copy.

    Returns rows landed, stored, missing from the store and surplus in it, per
    sector, gas and year. The missing and surplus rows themselves go to two tables.
    """
    landed = _landed_facilities(spark, folder, AUDITED_COLUMNS).drop("target_table")
    stored = RawTables(spark, folder).source_emissions.select(*(
        (clean_text(name) if kind == "string" else nan_to_null(name) if kind == "double" else F.col(name)).alias(name)
        for name, kind in AUDITED_COLUMNS.items()))
    checkpoint_root(spark)
    compared = quality.compare_copies(landed, stored).checkpoint()
    for name in ("missing", "surplus"):
        replace_table(quality.each_copy(compared, name), workspace(spark, "audit", f"{name}_rows"))
    return compared.groupBy("sector", "gas", F.year("start_time").alias("emission_year")).agg(
        *(F.sum(name).alias(f"{name}_rows") for name in ("landed", "stored", "missing", "surplus")))


def publish_landed_emissions(spark: SparkSession, folder: str, max_null_rate: float = 0.05) -> DataFrame:
    """Load landed files and publish annual facility emissions from the tables that pass a gate.

    A facility table passes when at most ``max_null_rate`` of its quantities are
    missing and none is negative; all are judged before any is published. The
    gate's figures are kept in a table of their own.
    """
    rows = _landed_facilities(spark, folder, PUBLISHED_COLUMNS)
    quantity = F.col("emissions_quantity")
    gate = rows.groupBy("target_table").agg(
        F.avg(quantity.isNull().cast("int")).alias("null_rate"), F.count_if(quantity < 0).alias("negatives"),
    ).withColumn("passed", (F.col("null_rate") <= max_null_rate) & (F.col("negatives") == 0))
    gate = replace_table(gate, workspace(spark, "published", "_gate"))
    complete = rows.join(gate.filter("passed").select("target_table"), "target_table").dropna(
        subset=["iso3_country", "gas", "start_time", "emissions_quantity"])
    published = complete.groupBy(
        "iso3_country", F.regexp_extract("target_table", "^ct_(.*)_sources$", 1).alias("sector"), "gas",
        F.year("start_time").alias("emission_year"),
    ).agg(F.count_distinct("source_id").alias("facilities"), F.sum("emissions_quantity").alias("tonnes"),
          F.count_distinct("_source_file").alias("source_files"))
    written = replace_table(published, workspace(spark, "published", "facility_emissions"), ["emission_year"])
    return written.select(published.columns)

"""Landed CSV files: classification, parsing, typed raw tables, drift.

A landed file is a row (path, size_bytes, modified_time, content). The same
shape comes from a directory listing read with ``read_landed_files``, so the
loaders work on real landing folders and on tables of landed files alike.

Parsing runs inside ``mapInPandas``: each task splits its files into CSV
records with Python's csv module (doubled-quote escapes, quoted fields that
span lines), one file per call. A CSV file with multi-line fields cannot be
split between tasks, so one file is one unit of work; everything after the
split into records (header sanitising, missing tokens, typing, quarantine,
combining files by column name) is Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from emberline.functions.columns import (
    DECIMAL_PATTERN, INTEGER_PATTERN, clean_text, finite_decimal, sanitize_header,
)
from emberline.session import checkpoint_root
from emberline.sources.sinks import replace_table

SECTORS = ["agriculture", "buildings", "power", "transportation", "waste"]
VERSION_TAG = "_v5_6_0"
# Larger files are reported and left out by the jobs.
LARGEST_FILE_BYTES = 524_288_000
RECORDS_PER_PIECE = 10_000
TABLES_AT_ONCE = 6
UNREADABLE = -1
# File-kind endings of a sector file stem, tested in this order.
KIND_ENDINGS = [
    ("emissions_sources_confidence", "confidence"),
    ("emissions_sources_ownership", "ownership"),
    ("emissions_sources", "sources"),
    ("country_emissions", "country"),
]
# Field texts read as missing (the default missing-value tokens of pandas).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
# Column types forced by column name; every other column is text.
FORCED_TYPES = {
    "year": "int",
    "source_id": "bigint",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "created_date": "timestamp",
    "modified_date": "timestamp",
    "emissions_quantity": "double",
    "lat": "double",
    "lon": "double",
    "activity": "double",
    "emissions_factor": "double",
    "capacity_factor": "double",
    "capacity": "double",
}

RECORDS_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("record_no", LongType()),
    StructField("fields", ArrayType(StringType())),
])


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files below ``root`` as (path, size_bytes, modified_time, content)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    prefix = root.rstrip("/") + "/"
    return files.select(
        F.regexp_replace("path", "^.*?" + prefix.replace(".", r"\."), "").alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_time"),
        F.decode("content", "UTF-8").alias("content"),
    )


def file_manifest(files: DataFrame, version_tag: str = VERSION_TAG, max_bytes: int | None = None,
                  sectors: list[str] = SECTORS) -> DataFrame:
    """Classify every landed file into a raw target table or a skip reason.

    Files over ``max_bytes`` are skipped as too large; by default none are.
    """
    pattern = r"^landing/climate_trace/(" + "|".join(sectors) + r")/([^/]+)\.csv$"
    sector = F.regexp_extract("path", pattern, 1)
    name = F.regexp_extract("path", pattern, 2)
    is_sector_file = F.col("path").rlike(pattern)
    stem = F.replace(name, F.lit(version_tag), F.lit(""))
    kind = None
    for ending, k in reversed(KIND_ENDINGS):
        kind = F.when(stem.endswith(ending), F.lit(k)) if kind is None else F.when(
            stem.endswith(ending), F.lit(k)).otherwise(kind)
    kind = F.when(is_sector_file, kind)
    out = files.select(
        "path",
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.when(kind.isNotNull(), sector).alias("sector"),
        kind.alias("kind"),
        "size_bytes",
    )
    out = out.withColumn(
        "target_table",
        F.when(F.col("kind").isNotNull(), F.concat(F.lit("ct_"), "sector", F.lit("_"), "kind")),
    )
    fits = F.lit(True) if max_bytes is None else F.col("size_bytes") <= max_bytes
    status = (
        F.when(F.col("kind").isNotNull() & fits, "load")
        .when(F.col("kind").isNotNull(), "too_large")
        .when(is_sector_file, "unrecognized")
        .otherwise("outside")
    )
    return out.withColumn("status", status).select(
        "path", "file_name", "sector", "kind", "target_table", "size_bytes", "status"
    )


def _numbered_records(text: str, skip_lines: int):
    """(record number, fields) of every record that isn't blank."""
    for _ in range(skip_lines):
        text = text.partition("\n")[2]
    number = 0
    try:
        for record in csv.reader(io.StringIO(text, newline="")):
            if record:
                yield number, record
                number += 1
    except csv.Error as error:
        yield UNREADABLE, [str(error)]


def _split_records(skip_lines: int, header_only: bool):
    def run(batches):
        csv.field_size_limit(sys.maxsize)
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                records = _numbered_records(content or "", skip_lines)
                piece = list(islice(records, 1 if header_only else RECORDS_PER_PIECE))
                while piece:
                    yield pd.DataFrame({"path": path, "record_no": [n for n, _ in piece],
                                        "fields": [fields for _, fields in piece]})
                    piece = [] if header_only else list(islice(records, RECORDS_PER_PIECE))
    return run


def csv_records(files: DataFrame, skip_lines: int = 0, header_only: bool = False) -> DataFrame:
    """Split each file's content into CSV records: (path, record_no, fields).

    Where a file can't be read on, one last record numbered ``UNREADABLE`` holds
    the reason.
    """
    return files.select("path", "content").mapInPandas(
        _split_records(skip_lines, header_only), RECORDS_SCHEMA
    )


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def _field(fields, header, name: str):
    """The field under header ``name`` (first occurrence), or NULL when absent."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.get(fields, (pos - 1).cast("int")))


def _missing_to_null(v):
    return F.when(~v.isin(MISSING_TOKENS), v)


def typed_value(v, type_name: str):
    """(value, failed) for a field text under a type name."""
    t = F.trim(v)
    if type_name in ("int", "bigint"):
        cast = t.try_cast(type_name)
        ok = t.rlike(INTEGER_PATTERN) & cast.isNotNull()
        return F.when(ok, cast), v.isNotNull() & ~ok
    if type_name == "double":
        special = t.rlike(r"^(?i)[+-]?(inf|infinity)$")
        cast = t.try_cast("double")
        ok = (t.rlike(DECIMAL_PATTERN) | special) & cast.isNotNull()
        return F.when(ok, cast), v.isNotNull() & ~ok
    if type_name == "timestamp":
        cast = t.try_cast("timestamp_ntz")
        return cast, v.isNotNull() & cast.isNull()
    return clean_text(v), F.lit(False)


def column_type(name: str, kind: str | None) -> str:
    if kind == "confidence" and name == "capacity":
        return "string"
    return FORCED_TYPES.get(name, "string")


def file_headers(files: DataFrame) -> DataFrame:
    """(path, header) with sanitised header names, from the first record of each file."""
    return header_records(csv_records(files, header_only=True))


def header_records(records: DataFrame) -> DataFrame:
    """(path, header) of parsed files."""
    return records.filter(F.col("record_no") == 0).select("path", F.transform("fields", sanitize_header).alias("header"))


def header_columns(headers: DataFrame, manifest: DataFrame) -> dict[str, list[str]]:
    """Column names of each target table, in order of first appearance.

    This collects table metadata (a few names per file), never data rows.
    """
    cols = headers.join(manifest.select("path", "target_table"), "path").select(
        "target_table", "path", F.posexplode("header").alias("pos", "column_name")
    )
    first = cols.groupBy("target_table", "column_name").agg(
        F.min(F.struct("path", "pos")).alias("first")
    ).orderBy("target_table", "first")
    out: dict[str, list[str]] = {}
    for r in first.collect():
        out.setdefault(r["target_table"], []).append(r["column_name"])
    return out


def typed_rows(files: DataFrame, headers: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """Data records of the files as typed columns, plus ``_path`` and ``_failed``."""
    records = csv_records(files).filter(F.col("record_no") != 0)
    data = records.join(headers, "path", "left")
    exprs, failures = [], []
    for c in columns:
        raw = _missing_to_null(_field(F.col("fields"), F.col("header"), c))
        value, failed = typed_value(raw, column_type(c, kind))
        exprs.append(value.alias(c))
        failures.append(F.when(failed, F.lit(c)))
    return data.select(
        F.col("path").alias("_path"), *exprs,
        F.when(F.col("record_no") == UNREADABLE, F.array(F.lit("*")))
        .otherwise(F.array_compact(F.array(*failures))).alias("_failed"),
    )


def load_table(files: DataFrame, headers: DataFrame, columns: list[str], kind: str,
               path: str, staging: str) -> DataFrame:
    """Load the files of one raw table and return how each fared.

    Rows go to ``staging`` first, each with the columns that failed, and from there
    to the table at ``path`` where nothing in their file failed. Returns one row per
    file with ``target_table``, ``file_name``, ``path``, ``_rows`` and ``_failed_columns``.
    """
    staged = replace_table(typed_rows(files, headers, columns, kind), staging)
    per_file = staged.groupBy("_path").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.array_distinct(F.flatten(F.collect_set("_failed"))).alias("_failed_columns"),
    )
    bad = per_file.filter(F.size("_failed_columns") > 0).select("_path")
    names = files.select(F.col("path").alias("_path"), F.col("file_name").alias("_source_file"))
    good = staged.join(bad, "_path", "left_anti").join(names, "_path")
    replace_table(good.select(*map(quoted, columns), "_source_file"), path)
    return files.select("target_table", "file_name", "path").join(
        per_file.withColumnRenamed("_path", "path"), "path", "left")


def load_landed_tables(files: DataFrame, manifest: DataFrame, table_path, staging_path):
    """Load every loadable file into its raw table; quarantine failing files whole.

    ``table_path(name)`` and ``staging_path(name)`` give storage folders. The
    files are first sorted into one folder per table, so that each is read for
    its own table only; a few tables load side by side. Returns (report, quarantine).
    """
    spark = files.sparkSession
    loadable = manifest.filter(F.col("status") == "load")
    checkpoint_root(spark)
    todo = replace_table(
        files.select("path", "content").join(loadable.select("path", "target_table", "kind", "file_name"), "path"),
        staging_path("_files"), ["target_table"])
    headers = file_headers(todo).checkpoint()
    columns = header_columns(headers, loadable)
    kinds = {r["target_table"]: r["kind"] for r in loadable.select("target_table", "kind").distinct().collect()}

    def load(table: str) -> DataFrame:
        return load_table(todo.filter(F.col("target_table") == table), headers, columns.get(table, []),
                          kinds[table], table_path(table), staging_path(table))

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        loaded = list(pool.map(load, sorted(kinds)))
    results = spark.createDataFrame([], "path string, target_table string, file_name string, _rows bigint, "
                                        "_failed_columns array<string>")
    for result in loaded:
        results = results.unionByName(result)
    failed = F.coalesce(F.size("_failed_columns"), F.lit(0)) > 0
    report = results.select(
        "target_table", F.col("file_name").alias("source_file"), "path",
        F.when(failed, F.lit(0)).otherwise(F.coalesce("_rows", F.lit(0))).cast("bigint").alias("rows_loaded"),
        F.when(failed, "quarantined").otherwise("loaded").alias("status"),
    )
    return report, results.filter(failed).select("target_table", "path", F.col("_failed_columns").alias("failed_columns"))


def wide_sheet_rows(files: DataFrame) -> DataFrame:
    """A landed wide national sheet as (year, country, emissions_mtco2).

    Line 1 is a title and is skipped; line 2 is the header (first column is
    the year, the others are country names kept verbatim); every later
    record is one year. A value survives when both its year and the value are
    finite decimal numbers.
    """
    records = csv_records(files, skip_lines=1)
    header = records.filter(F.col("record_no") == 0).select("path", F.col("fields").alias("header"))
    data = records.filter(F.col("record_no") > 0).join(header, "path")
    cells = data.select(
        F.col("fields")[0].alias("year_text"),
        F.posexplode("fields").alias("pos", "value_text"),
        "header",
    ).filter(F.col("pos") > 0)
    out = cells.select(
        finite_decimal("year_text").alias("_year"),
        F.get(F.col("header"), F.col("pos")).alias("country"),
        finite_decimal("value_text").alias("emissions_mtco2"),
    ).filter(F.col("_year").isNotNull() & F.col("emissions_mtco2").isNotNull())
    return out.select(F.col("_year").cast("int").alias("year"), "country", "emissions_mtco2")


def infer_type(values) -> object:
    """Type name of a column from its non-null field texts (an aggregate)."""
    return (
        F.when(F.count(values) == 0, "empty")
        .when(F.bool_and(F.coalesce(F.trim(values).rlike(INTEGER_PATTERN), F.lit(True))), "bigint")
        .when(F.bool_and(F.coalesce(F.trim(values).rlike(DECIMAL_PATTERN), F.lit(True))), "double")
        .otherwise("string")
    )


def schema_drift(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Added, missing and retyped columns of each loadable file against its reference file.

    The reference is the table's oldest file. Each file is parsed once.
    """
    checkpoint_root(files.sparkSession)
    loadable = manifest.filter(F.col("status") == "load").select("path", "target_table", "kind")
    todo = files.select("path", "content", "modified_time").join(loadable, "path")
    parsed = csv_records(todo).checkpoint()
    headers = header_records(parsed)
    records = parsed.filter(F.col("record_no") > 0)
    cells = records.join(headers, "path").select(
        "path", F.explode(F.arrays_zip("header", "fields")).alias("cell")
    ).select("path", F.col("cell.header").alias("column_name"),
             _missing_to_null(F.col("cell.fields")).alias("value"))
    observed = cells.groupBy("path", "column_name").agg(infer_type(F.col("value")).alias("_inferred"))
    columns = headers.select("path", F.explode(F.array_distinct("header")).alias("column_name"))
    typed = columns.join(observed, ["path", "column_name"], "left").join(loadable, "path")
    forced = F.lit(None).cast("string")
    for name, type_name in FORCED_TYPES.items():
        forced = F.when(F.col("column_name") == name, F.lit(type_name)).otherwise(forced)
    forced = F.when((F.col("kind") == "confidence") & (F.col("column_name") == "capacity"),
                    F.lit("string")).otherwise(forced)
    typed = typed.select(
        "path", "target_table", "column_name",
        F.coalesce(forced, F.col("_inferred"), F.lit("empty")).alias("column_type"),
    )
    order = Window.partitionBy("target_table").orderBy("modified_time", "path")
    ranked = todo.select("path", "target_table", "modified_time").withColumn(
        "_n", F.row_number().over(order)
    )
    reference = ranked.filter("_n = 1").select(F.col("path").alias("_ref"))
    others = ranked.filter("_n > 1").select("path", "target_table")
    ref_cols = typed.join(reference, F.col("path") == F.col("_ref")).select(
        "target_table", "column_name", F.col("column_type").alias("expected_type")
    )
    file_cols = typed.join(others.select("path"), "path")
    pairs = others.join(ref_cols, "target_table").select("path", "target_table", "column_name",
                                                          "expected_type")
    both = file_cols.select("path", "target_table", "column_name",
                            F.col("column_type").alias("actual_type")).join(
        pairs, ["path", "target_table", "column_name"], "full"
    )
    change = (
        F.when(F.col("expected_type").isNull(), "added")
        .when(F.col("actual_type").isNull(), "missing")
        .when((F.col("expected_type") != F.col("actual_type"))
              & (F.col("expected_type") != "empty") & (F.col("actual_type") != "empty"), "retyped")
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "path", "target_table", "column_name", "change", "expected_type", "actual_type"
    )

"""Streamed totals equal those of the whole table, however the rows arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from emberline.operators.dedupe import current_facility_rows
from emberline.streaming.live_totals import run_live_totals


def test_batches_repeats_and_a_restart(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/source_emissions.parquet")
    part = F.pmod(F.xxhash64("source_id", "start_time", "modified_date"), F.lit(3))
    folders = [str(tmp_path / name) for name in ("in", "out", "progress")]
    for chosen in ([1], [0, 1], [2]):
        rows.where(part.isin(chosen)).coalesce(2).write.mode("append").parquet(folders[0])
        found = run_live_totals(spark, folders[0], rows.schema, *folders[1:], files_per_trigger=1)
    current = current_facility_rows(rows, ["iso3_country", "emissions_quantity"]).where("iso3_country is not null")
    want = current.groupBy("iso3_country", "gas", F.trunc("start_time", "month").alias("month")).agg(
        F.sum("emissions_quantity").alias("expected"),
        F.count_distinct(F.when(F.col("emissions_quantity").isNotNull(), F.col("source_id"))).alias("facilities"),
        F.max("modified_date").alias("last_update"))
    assert found.count() == want.count()
    same = found.join(want, ["iso3_country", "gas", "month", "facilities", "last_update"]).where(
        "tonnes <=> expected or abs(tonnes - expected) <= 1e-9 * abs(expected)")
    assert same.count() == want.count()

"""Monthly emission totals that follow facility rows and their corrections as they stream in.

Each batch's rows are kept by month. A batch then rebuilds the totals of the
months that it touches, from the latest version of every value, and leaves the
other months alone. A batch that runs twice replaces its own files, so nothing
is lost or counted double after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.functions.columns import nan_to_null
from emberline.operators.dedupe import FACILITY_KEY, latest_per_key
from emberline.sources.sinks import replace_partitions

VERSION_COLUMNS = [*FACILITY_KEY, "modified_date", "iso3_country", "emissions_quantity"]


def current_totals(versions: DataFrame) -> DataFrame:
    """Totals per country, gas and month over the latest version of every value."""
    quantity = F.col("emissions_quantity")
    return latest_per_key(versions, FACILITY_KEY, ["modified_date"]).groupBy("iso3_country", "gas", "month").agg(
        F.sum(quantity).alias("tonnes"),
        F.count_distinct(F.when(quantity.isNotNull(), F.col("source_id"))).alias("facilities"),
        F.max("modified_date").alias("last_update"))


def update_totals(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store a batch's rows and bring the totals of its months up to date."""
    rows = batch.select(*VERSION_COLUMNS).withColumn("emissions_quantity", nan_to_null("emissions_quantity"))
    rows = latest_per_key(rows, FACILITY_KEY, ["modified_date"]).withColumn(
        "month", F.trunc("start_time", "month")).withColumn("_batch", F.lit(batch_id))
    versions = replace_partitions(rows, f"{out_dir}/versions", ["month", "_batch"])
    months = [row.month for row in versions.filter(F.col("_batch") == batch_id).select("month").distinct().collect()]
    touched = versions.filter(F.col("month").isin(months)).drop("_batch")
    replace_partitions(current_totals(touched), f"{out_dir}/totals", ["month"])


def run_live_totals(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                    checkpoint_dir: str, files_per_trigger: int = 4) -> DataFrame:
    """Take in every facility file landed in ``source_dir`` so far and return the totals.

    Progress is kept in ``checkpoint_dir``; a later run takes only new files.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: update_totals(batch, batch_id, out_dir))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    totals = spark.read.parquet(f"{out_dir}/totals")
    return totals.filter(F.col("iso3_country").isNotNull()).select(
        "iso3_country", "gas", F.col("month").cast("date").alias("month"), "tonnes", "facilities", "last_update")

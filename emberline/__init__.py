"""emberline: greenhouse-gas emissions analytics on Apache Spark.

The package turns raw emissions inventories, facility records, ownership
records, economic indicators, gridded weather and sensor streams into
country-by-year tables, and answers ranking, trend, sector-mix,
correlation, anomaly, clustering and forecasting questions over them.

Layout:

* ``sources``   - readers and loaders for raw inputs (landed CSV files, the
  wide national sheet, indicator observations, weather grids) and sinks.
* ``functions`` - reusable column expressions (NaN handling, numeric text
  tests, safe correlation, name normalisation).
* ``operators`` - DataFrame-to-DataFrame transformations: deduplication,
  staging models, marts, facility analytics, data-quality checks,
  conformance, analytical questions and MLlib models.
* ``plans``     - end-to-end jobs ``job(spark, folder) -> DataFrame`` that
  read raw tables from a folder, run operators and publish outputs.
* ``streaming`` - Structured Streaming ingestion and monitoring jobs.
"""

__version__ = "0.1.0"

"""End-to-end jobs: ``job(spark, folder) -> DataFrame``.

A job reads raw tables from ``folder`` (one Parquet dataset per table),
runs operators, publishes outputs where its purpose requires it (under the
session's workspace, see ``emberline.session.workspace``), and returns the
result DataFrame.
"""

"""Bulk export of tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                  batch_size: int = 20_000, mode: str = "overwrite",
                  partitions: int | None = None) -> dict[str, int]:
    """Write each DataFrame to the table of the same name, in batches of ``batch_size`` rows.

    Each Spark partition opens one connection and commits per batch; ``partitions``
    caps the number of concurrent connections. Returns the row count written per table.
    """
    written = {}
    for name, df in tables.items():
        out = df.coalesce(partitions) if partitions else df
        (
            out.write.mode(mode)
            .option("batchsize", str(batch_size))
            .option("isolationLevel", "READ_COMMITTED")
            .jdbc(url, name, properties=properties)
        )
        written[name] = df.count()
    return written

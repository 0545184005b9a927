"""Row-aligned work on Arrow batches.

Long texts make a batch of a fixed row count arbitrarily large, so helpers here
hand out slices that are bounded by bytes as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``most`` bytes.

    One row is never cut; a longer value makes a slice of its own.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if held and held + (length or 0) > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def map_rows(frame: DataFrame, column: str, work: Callable[..., list[tuple]], adds: str,
             also: tuple[str, ...] = (), keep: bool = False) -> DataFrame:
    """Replace ``column`` by the columns ``adds`` that ``work`` computes from its values.

    ``work`` gets a list of values for ``column`` and one for each column in
    ``also``, which go too, and returns one tuple per row. All other columns
    pass through unchanged, and with ``keep`` the used ones do as well.
    """
    added = StructType.fromDDL(adds)
    used = [column, *also]
    kept = [field for field in frame.schema.fields if keep or field.name not in used]
    schema = StructType(kept + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for batch in slices(batches, column):
            made = zip(*work(*(batch.column(name).to_pylist() for name in used)), strict=True)
            arrays = [batch.column(field.name) for field in kept]
            arrays += [pa.array(values, target.field(field.name).type)
                       for field, values in zip(added.fields, made, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=target.names)

    return frame.mapInArrow(run, schema)

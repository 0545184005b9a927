"""Near-duplicate vectors: an exact metric range join on the unit sphere.

Pivots divide the vectors into cells. The triangle inequality says which cells a
vector can have partners in; it is copied to those and compared there, so cells
need nothing from each other. Where many vectors crowd around one pivot, closer
than half the range, all of them are partners by the same inequality, and their
pairs are counted without being formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from emberline.llm.components import connected_components
from emberline.llm.hot_keys import join_hot_keys
from emberline.session import checkpoint_root

LEAST_COSINE = 0.9
CELL_VECTORS = 8192
MOST_PIVOTS = 1024
SAMPLE_VECTORS = 2048
CROWD = 0.01
ROUNDING = 1e-6
CHUNK = 512


def packed_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, the vector's bytes and a digest of them; both NULL where a vector has no direction."""
    wide = isinstance(vectors.schema["embedding"].dataType.elementType, DoubleType)
    kind = "double" if wide else "float"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            numbers = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([len(item) if item.is_valid else 0 for item in lists])
            packed = []
            for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
                vector = numbers[start:end]
                packed.append(vector.tobytes() if np.isfinite(vector).all() and vector.any() else None)
            keys = [vector and hashlib.blake2b(vector, digest_size=16).digest() for vector in packed]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())],
                names=["vec_id", "key", "vector"])

    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>")
                          ).mapInArrow(run, "vec_id bigint, key binary, vector binary")


def unit_rows(vectors: list[bytes], kind: str) -> np.ndarray:
    """Vectors of length one in double precision; shorter ones end in zeros."""
    width = max(map(len, vectors))
    rows = np.frombuffer(b"".join(vector.ljust(width, b"\0") for vector in vectors), kind)
    rows = rows.reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


@dataclass
class Pivots:
    """The first ``crowds`` pivots lead crowds; the others divide what belongs to none."""

    rows: np.ndarray
    crowds: int
    reach: float

    def homes(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own cell, and all its distances to pivots."""
        away = np.sqrt(np.maximum(2 - 2 * cosines(units, self.rows), 0))
        home = self.crowds + np.argmin(away[:, self.crowds:], axis=1)
        if self.crowds:
            nearest = np.argmin(away[:, :self.crowds], axis=1)
            inside = away[np.arange(len(units)), nearest] <= self.reach / 2 - ROUNDING
            home = np.where(inside, nearest, home)
        return home, away

    def visits(self, home: np.ndarray, away: np.ndarray) -> np.ndarray:
        """Whether each vector can have partners in each earlier cell.

        A crowd lies within half the reach around its pivot. Two other cells are
        divided by the plane half-way between their pivots.
        """
        visited = away <= 1.5 * self.reach + ROUNDING
        own = away[np.arange(len(home)), home]
        gaps = np.sqrt(np.maximum(2 - 2 * cosines(self.rows, self.rows), ROUNDING ** 2))
        plane = (away ** 2 - own[:, None] ** 2) / (2 * gaps[home])
        visited[:, self.crowds:] = plane[:, self.crowds:] <= self.reach + ROUNDING
        return visited & (np.arange(len(self.rows)) < home[:, None])


def choose_pivots(sample: list[bytes], kind: str, total: int, least: float) -> Pivots:
    """Pivots from a sample: the centres of its crowds, then as many others as there are cells to fill."""
    units = unit_rows(sample, kind)
    reach = float(np.sqrt(2 - 2 * least))
    close = cosines(units, units) >= 1 - (reach / 2 - ROUNDING) ** 2 / 2
    crowds, free = [], np.ones(len(units), bool)
    while True:
        partners = close[:, free].sum(axis=1)
        first = int(np.argmax(partners))
        if partners[first] < max(3, CROWD * len(units)):
            break
        crowds.append(first)
        free &= ~close[first]
    others = np.flatnonzero(free) if free.any() else np.arange(len(units))
    others = others[:min(MOST_PIVOTS, -(-total // CELL_VECTORS))]
    return Pivots(units[np.append(np.array(crowds, np.int64), others)], len(crowds), reach)


class Cell:
    """The vectors at home in one part of a cell; visitors pass by in chunks."""

    def __init__(self, keys: list[bytes], counts: np.ndarray, units: np.ndarray, least: float):
        self.keys, self.counts, self.units, self.least = keys, counts, units, least
        self.links = np.zeros(len(keys))
        self.group = np.arange(len(keys))

    def partners(self, units: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Compare chunks of vectors; members with a common partner join one group."""
        for at in range(0, len(units), CHUNK):
            rows, members = np.nonzero(cosines(units[at:at + CHUNK], self.units) >= self.least)
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            for start, end in zip(starts, np.append(starts, len(rows))[1:], strict=True):
                groups = self.group[members[start:end]]
                if groups.min() != groups.max():
                    renamed = np.arange(len(self.group))
                    renamed[groups] = groups.min()
                    self.group = renamed[self.group]
            yield at, rows, members

    def compare_members(self) -> None:
        for at, rows, members in self.partners(self.units, self.counts):
            self.links += np.bincount(rows + at, self.counts[members], len(self.links))

    def compare_visitors(self, keys: list[bytes], counts: np.ndarray, units: np.ndarray) -> Iterator[tuple]:
        for at, rows, members in self.partners(units, counts):
            self.links += np.bincount(members, counts[rows + at], len(self.links))
            found = np.bincount(rows, self.counts[members])
            firsts = np.flatnonzero(np.diff(rows, prepend=-1))
            for row, member in zip(rows[firsts], members[firsts], strict=True):
                yield keys[row + at], int(found[row]), self.keys[member]

    def results(self) -> Iterator[tuple]:
        for key, found, group in zip(self.keys, self.links, self.group, strict=True):
            yield key, int(found), self.keys[group]


def links_in_cells(kind: str, least: float, crowds: dict[int, tuple[int, bytes]]):
    """Compare cell by cell; members come before visitors, and a cell's rows follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for row in results(batches):
            found.append(row)
            if len(found) == 20_000:
                yield frame(found)
                found = []
        if found:
            yield frame(found)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place, members, cell = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            names = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]).astype(int)
            starts = np.flatnonzero(np.any(np.diff(names, axis=0, prepend=-1), axis=1))
            for start, end in zip(starts, np.append(starts[1:], len(names)), strict=True):
                number, part, visiting = names[start].tolist()
                rows = [batch.column(k).slice(start, end - start).to_pylist() for k in (3, 4, 5)]
                if place != (number, part):
                    cell = cell or settled(place, members)
                    yield from cell.results() if cell else ()
                    place, members, cell = (number, part), [], None
                if not visiting:
                    members.append(rows)
                    continue
                cell = cell or settled(place, members)
                if cell:
                    yield from cell.compare_visitors(rows[0], np.array(rows[1]), unit_rows(rows[2], kind))
        cell = cell or settled(place, members)
        yield from cell.results() if cell else ()

    def settled(place: tuple[int, int] | None, members: list) -> Cell | None:
        """The members' own links: all of them in a crowd, compared elsewhere."""
        if not members:
            return None
        keys, counts, vectors = (sum(column, []) for column in zip(*members, strict=True))
        cell = Cell(keys, np.array(counts), unit_rows(vectors, kind), least)
        if place[0] in crowds:
            cell.links += crowds[place[0]][0]
            cell.group[:] = 0
        else:
            cell.compare_members()
        return cell

    def frame(rows: list[tuple]) -> pa.RecordBatch:
        keys, counts, others = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(counts, pa.int64()), pa.array(others, pa.binary())],
            names=["key", "n", "other"])

    return run


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Link all vectors whose cosine is ``least`` or more, and group what the links reach.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the least ``vec_id`` reachable, its own
    included) and ``kept`` (whether that is its own). Equal vectors are compared
    once. Vectors that are NULL, all zero, or hold NULL or non-finite numbers link
    with nothing; a shorter vector counts as filled up with zeros. A NULL
    ``vec_id`` is never the least; a group without any other id keeps all rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    kind = "<f8" if isinstance(vectors.schema["embedding"].dataType.elementType, DoubleType) else "<f4"
    rows = packed_vectors(vectors)
    nodes = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")).checkpoint()
    total = nodes.count()
    alone = rows.where("key is null").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not total:
        return alone.withColumn("kept", F.lit(True))
    sample = [row.vector for row in nodes.orderBy("key").limit(SAMPLE_VECTORS).collect()]
    pivots = choose_pivots(sample, kind, total, least)

    def home_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                home, _ = pivots.homes(unit_rows(part.column(2).to_pylist(), kind))
                yield pa.RecordBatch.from_arrays([pa.array(home, pa.int32()), part.column(0), part.column(1)],
                                                 names=["cell", "key", "n"])

    sizes = {row.cell: row for row in nodes.select("key", "n", "vector").mapInArrow(
        home_cells, "cell int, key binary, n bigint").groupBy("cell").agg(
        F.count("*").alias("members"), F.sum("n").alias("n"), F.min("key").alias("key")).collect()}
    parts = {cell: -(-row.members // CELL_VECTORS) for cell, row in sizes.items()}
    crowds = {cell: (row.n, bytes(row.key)) for cell, row in sizes.items() if cell < pivots.crowds}

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for the part of its cell where a vector is at home, and one for each that it visits."""
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                piece = batch.slice(at, CHUNK)
                home, away = pivots.homes(unit_rows(piece.column(2).to_pylist(), kind))
                visits = pivots.visits(home, away)
                made = []
                for row, (key, cell) in enumerate(zip(piece.column(0).to_pylist(), home.tolist(), strict=True)):
                    own = int.from_bytes(key[:8], "little") % parts[cell]
                    made.append((row, cell, own, False))
                    if cell >= pivots.crowds:
                        made += [(row, cell, part, True) for part in range(own)]
                    made += [(row, other, part, True) for other in np.flatnonzero(visits[row]).tolist()
                             for part in range(parts.get(other, 0))]
                source, cell, part, visiting = zip(*made, strict=True)
                taken = piece.take(pa.array(source))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(part, pa.int32()), pa.array(visiting), *taken.columns],
                    names=["cell", "part", "visiting", "key", "n", "vector"])

    placed = nodes.select("key", "n", "vector").mapInArrow(
        places, "cell int, part int, visiting boolean, key binary, n bigint, vector binary")
    found = (placed.repartition("cell", "part").sortWithinPartitions("cell", "part", "visiting")
             .mapInArrow(links_in_cells(kind, least, crowds), "key binary, n bigint, other binary").checkpoint())
    leaders = spark.createDataFrame([(cell, key) for cell, (_, key) in crowds.items()], "cell int, leader binary")
    members = nodes.select("key", "n", "vector").mapInArrow(home_cells, "cell int, key binary, n bigint")
    crowded = members.join(F.broadcast(leaders), "cell").select("key", F.col("leader").alias("other"))
    groups = connected_components(found.select("key", "other").union(crowded), "key", "other")
    named = (nodes.select("key", "id", F.col("n").alias("rows"))
             .join(found.groupBy("key").agg(F.sum("n").alias("links")), "key")
             .join(groups.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")).checkpoint())
    least_ids = named.groupBy("component").agg(F.min("id").alias("component_id"), F.count("*").alias("members"))
    named = join_hot_keys(named, least_ids, "component", "members", total)
    linked = join_hot_keys(rows.where("key is not null").select("vec_id", "key"),
                           named.select("key", "rows", "links", "component_id"), "key", "rows",
                           named.agg(F.sum("rows")).first()[0])
    return linked.select("vec_id", (F.col("links") - 1).alias("n_links"), "component_id").union(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

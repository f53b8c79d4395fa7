"""Near-duplicate embeddings by cosine similarity, complete and exact.

Spherical k-means, learned from a sample, assigns every vector to a cell.
Vectors are compared in blocks within their cell.  A vector also visits each
cell that can hold a neighbour: the triangle inequality for angles rules out
the others.  Clustered vectors visit few cells, unrelated ones many.  A task
holds one block and reads its visitors as they come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.graph import connected_components
from tabforge.llm.store import written
from tabforge.llm.textscan import mix
from tabforge.llm.vectors import block_rows, doubles, matrix, meetings, sample, together, unit

MOST_CELLS = 1024
#: Pairs of vectors that one step compares.
COMPARED = 1 << 22

_VISITS = "place int, visits boolean, id long, copies long, row binary"


def spherical_kmeans(rows: np.ndarray, cells: int, steps: int = 12) -> np.ndarray:
    """Unit centroids of unit ``rows``; a cell that empties keeps its centroid."""
    centroids = rows[np.random.default_rng(22).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(steps):
        nearest = (rows @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        full = np.linalg.norm(sums, axis=1) > 1e-9
        centroids[full] = unit(sums[full])
    return centroids


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = doubles(batch.column("row"), centroids.shape[1]) @ centroids.T
            out = [pa.array(close.argmax(1).astype(np.int32)), pa.array(close.max(1))]
            yield pa.RecordBatch.from_arrays(out, ["cell", "close"])

    return run


def _visits(centroids: np.ndarray, blocks: np.ndarray, reach: np.ndarray, least: float):
    """Each vector at home in a block of its cell, and as a visitor in every other block that may hold a neighbour.

    Of two blocks only one visits the other; which one alternates, so that all get about as many visitors.
    """
    apart = np.arccos(least)
    between = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    first = np.cumsum(blocks) - blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = np.clip(doubles(batch.column("row"), centroids.shape[1]) @ centroids.T, -1, 1)
            home = close.argmax(1)
            own = mix(batch.column("id").to_numpy().view(np.uint64)) % blocks[home].astype(np.uint64)
            places = first[home] + own.astype(np.int64)

            def sent(part: pa.RecordBatch, to: np.ndarray, visits: bool) -> pa.RecordBatch:
                head = [pa.array(to.astype(np.int32)), pa.array(np.full(len(to), visits))]
                return pa.RecordBatch.from_arrays([*head, *part.columns], ["place", "visits", "id", "copies", "row"])

            yield sent(batch, places, False)
            for cell in range(len(centroids)):
                side = close[np.arange(len(home)), home] - close[:, cell] <= 2 * np.sin(apart / 2) * between[home, cell] + 1e-9
                near = side & (np.arccos(close[:, cell]) <= reach[cell] + apart + 1e-9)
                for there in range(first[cell], first[cell] + blocks[cell]):
                    turn = (places < there) == ((places + there) % 2 == 0)
                    at = np.flatnonzero(near & turn & (places != there))
                    if len(at):
                        yield sent(batch.take(pa.array(at)), np.full(len(at), there), True)

    return run


def _labels(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each side's vectors reach within this comparison."""
    top = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, top).min(1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], top).min(0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compared(size: int, least: float):
    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return table["id"].to_numpy(), table["copies"].to_numpy(), doubles(table["row"], size)

    def hold(table: pa.Table) -> tuple[np.ndarray, ...]:
        ids, copies, rows = arrays(table)
        return ids, copies, rows, rows.astype(np.float32).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (home_ids, home_copies, home, short), table, own in meetings(batches, hold):
            all_ids, all_copies, all_rows = arrays(table)
            step = max(1, COMPARED // len(home))
            for at in range(0, len(all_ids), step):
                ids, copies, rows = (x[at : at + step] for x in (all_ids, all_copies, all_rows))
                close = rows.astype(np.float32) @ short
                linked = close >= least - 1e-5
                if own:
                    linked &= ids[:, None] < home_ids
                a, b = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
                if not len(a):
                    continue
                linked, close = linked[np.ix_(a, b)], close[np.ix_(a, b)]
                i, j = np.nonzero(linked & (close < least + 1e-5))  # too near to tell in single precision
                for k in range(0, len(i), 1 << 14):
                    x, y = i[k : k + (1 << 14)], j[k : k + (1 << 14)]
                    linked[x, y] = (rows[a[x]] * home[b[y]]).sum(1) >= least
                left, right = _labels(linked, ids[a], home_ids[b])
                counts = linked @ home_copies[b], copies[a] @ linked
                out = zip((ids[a], counts[0], left), (home_ids[b], counts[1], right))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["id", "links", "label"])

    return run


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, at = matrix(batch.column("vector"))
        blobs = pa.array([row.tobytes() for row in unit(rows)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), blobs], ["id", "row"])


def linked_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9) -> DataFrame:
    """``(id_column, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors are linked if their cosine is at least ``least``.  ``n_links``
    counts the others linked directly, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks that one.  Vectors that are null,
    zero, or hold null or non-finite components have no links.  Rows with equal
    ids are one vector; a row without an id has no links and is kept.  All
    vectors are expected to have the same length.
    """
    raw = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    held = raw.where("id is not null and vector is not null")
    single = held.mapInArrow(_units, "id long, row binary").groupBy("id").agg(F.min("row").alias("row"))
    single = written(single, "unit-vectors")
    same = single.groupBy("row").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = written(same.select(F.col("first").alias("id"), "copies", "row"), "distinct-vectors")
    print_of = F.xxhash64("row"), F.sha1("row")
    firsts = distinct.select(F.col("id").alias("first"), "copies", F.struct(*print_of).alias("print"))
    names = written(single.select("id", F.struct(*print_of).alias("print")).join(firsts, "print").select("id", "first", "copies"), "vector-names")

    learned = sample(held)
    n = distinct.count()
    found = None
    if n and len(learned):
        held_rows = block_rows(n, learned.shape[1])
        centroids = spherical_kmeans(learned, min(MOST_CELLS, -(-n // held_rows)))
        cells = distinct.mapInArrow(_assigned(centroids), "cell int, close double").groupBy("cell").agg(F.count("*"), F.min("close"))
        blocks, reach = np.ones(len(centroids), np.int64), np.full(len(centroids), -1.0)
        for cell, size, close in cells.collect():
            blocks[cell], reach[cell] = -(-size // held_rows), np.arccos(np.clip(close, -1, 1))
        visits = together(distinct.mapInArrow(_visits(centroids, blocks, reach, least), _VISITS), int(blocks.sum()))
        found = written(visits.mapInArrow(_compared(centroids.shape[1], least), "id long, links long, label long"), "vector-links")
    else:
        found = single.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("label")).limit(0)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    named = names.join(counts.withColumnRenamed("id", "first"), "first", "left").join(classes, F.col("first") == F.col("node"), "left")
    named = named.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    out = raw.select("id").join(named, "id", "left")
    component = F.coalesce("component_id", "id")
    out = out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))

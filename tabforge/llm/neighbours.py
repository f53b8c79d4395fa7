"""Nearest neighbours of embeddings by multi-index hashing.

A rotation learned from a sample (iterative quantisation, Gong and Lazebnik,
2011) turns vectors into 64-bit codes.  Codes are indexed by each of their
16-bit parts.  If two codes differ in at most r bits, one part differs in at
most r / 4, so looking into the buckets that near for every part retrieves all
codes within r.  Those are ranked by the cosine of the original vectors.  A
task indexes one block of the vectors and reads the queries as they come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.store import written
from tabforge.llm.vectors import block_rows, doubles, matrix, meetings, sample, together, unit

PARTS = 4
#: Share of the sample's true neighbours that the search radius takes in.
COVERED = 0.98

_BITS = np.array([i.bit_count() for i in range(1 << 16)], np.uint8)


@dataclass(frozen=True)
class Coder:
    """A learned rotation to binary codes and the Hamming radius that finds neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """Codes as ``PARTS`` 16-bit parts for each unit vector."""
        bits = np.zeros((len(rows), PARTS * 16), bool)
        bits[:, : self.rotation.shape[1]] = (rows - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distances between all codes of ``a`` and ``b``."""
    return sum(_BITS[a[:, None, k] ^ b[None, :, k]].astype(np.int16) for k in range(PARTS))


def fit_coder(rows: np.ndarray, nearest: int, steps: int = 40) -> Coder:
    """Learn the rotation on unit ``rows`` and set the radius by their true neighbours."""
    mean = rows.mean(0)
    _, _, axes = np.linalg.svd(rows - mean, full_matrices=False)
    axes = axes[: PARTS * 16].T
    flat = (rows - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(23).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    coder = Coder(mean, axes @ turn, PARTS * 16)
    some = rows[:: max(1, len(rows) // 400)]
    close = some @ rows.T
    close[np.arange(len(some)), np.arange(0, len(rows), max(1, len(rows) // 400))] = -2
    best = np.argsort(-close, axis=1)[:, : min(nearest, len(rows) - 1)]
    apart = np.take_along_axis(distances(coder.codes(some), coder.codes(rows)), best, 1)
    return Coder(mean, axes @ turn, int(np.quantile(apart, COVERED, method="higher")) if apart.size else PARTS * 16)


class PartIndex:
    """The codes of a block, bucketed by the value of each part."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.buckets = codes, []
        for k in range(PARTS):
            order = np.argsort(codes[:, k], kind="stable")
            values, first = np.unique(codes[order, k], return_index=True)
            self.buckets.append((values, np.append(first, len(codes)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes at most ``radius`` bits from ``code``."""
        met = np.zeros(len(self.codes), bool)
        for k, (values, first, order) in enumerate(self.buckets):
            near = _BITS[values ^ code[k]] <= radius // PARTS
            met[order[np.repeat(near, np.diff(first))]] = True
        at = np.flatnonzero(met)
        apart = _BITS[self.codes[at] ^ code].sum(1)
        return at[apart <= radius]


def _search(size: int, coder: Coder, nearest: int):
    def hold(table: pa.Table) -> tuple[np.ndarray, np.ndarray, PartIndex]:
        rows = doubles(table["row"], size)
        return table["id"].to_numpy(), rows, PartIndex(coder.codes(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, rows, index), table, own in meetings(batches, hold):
            if own:
                continue
            asked, out = doubles(table["row"], size), []
            for query, vector, code in zip(table["id"].to_numpy(), asked, coder.codes(asked)):
                radius, at = coder.radius, np.zeros(0, np.int64)
                while len(at) < min(nearest, len(ids) - 1) and radius <= PARTS * 16 + 3:
                    at = index.within(code, radius)
                    at = at[ids[at] != query]
                    radius += PARTS
                if not len(at):
                    continue
                close = rows[at] @ vector
                if len(at) > nearest:  # keep ties, whose products may differ in their last bit
                    at = at[close >= np.partition(close, -nearest)[-nearest] - 1e-12]
                close = (rows[at] * vector).sum(1)
                best = np.lexsort((ids[at], -close))[:nearest]
                out.append((np.full(len(best), query), ids[at][best], close[best]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])

    return run


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, at = matrix(batch.column("vector"))
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), pa.array([r.tobytes() for r in unit(rows)], pa.binary())], ["id", "row"])


def nearest_neighbours(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", every: int = 50, nearest: int = 5
) -> DataFrame:
    """``(query_id, rank, id_column, score)``: the ``nearest`` others by cosine for each id divisible by ``every``.

    Every other vector is a candidate.  Ties go to the smaller id.  Within a
    block the radius grows until enough codes are found, so a query lacks
    neighbours only if the table does.  Vectors that are null, zero, or hold
    null or non-finite components, and rows without an id take no part; rows
    with equal ids are one vector.
    """
    held = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where("id is not null and vector is not null")
    rows = written(held.mapInArrow(_units, "id long, row binary").groupBy("id").agg(F.min("row").alias("row")), "index-vectors")
    learned = sample(held)
    size = learned.shape[1]
    coder = fit_coder(learned, nearest) if len(learned) > 1 else Coder(np.zeros(size), np.eye(size)[:, : PARTS * 16], PARTS * 16)
    n = rows.count()
    blocks = -(-max(n, 1) // block_rows(n, size))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    index = rows.select(own.alias("place"), F.lit(False).alias("visits"), "id", "row")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = rows.where(F.col("id") % every == 0).select(everywhere.alias("place"), F.lit(True).alias("visits"), "id", "row")
    found = together(index.union(queries), blocks).mapInArrow(_search(size, coder, nearest), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")

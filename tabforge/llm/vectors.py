"""Helpers for columns of embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors from which quantisers are learned.
SAMPLE_ROWS = 16_384
#: Vectors are dealt out to about so many tasks, which hold no fewer rows and no more bytes of them each.
TASKS, LEAST_ROWS, MOST_BYTES = 32, 4096, 1 << 25


def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a list column as double rows, and their positions.

    Vectors that are null, zero, or hold null or non-finite components are left
    out, and so are those of another length than the first usable one.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy()
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    size = int(lengths[lengths > 0][0]) if lengths.any() else 0
    at = np.flatnonzero((lengths == size) & (lengths > 0))
    rows = values[starts[at][:, None] + np.arange(size)]
    good = np.isfinite(rows).all(1) & (rows != 0).any(1)
    return rows[good], at[good]


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares within range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def sample(vectors: DataFrame, most: int = SAMPLE_ROWS) -> np.ndarray:
    """At most ``most`` unit vectors of ``vectors(id, vector)``, the same ones in every run."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(most).toArrow()["vector"].combine_chunks()
    return unit(matrix(rows)[0]) if len(rows) else np.zeros((0, 1))


def block_rows(n: int, size: int) -> int:
    """How many of ``n`` vectors of length ``size`` one task holds while others visit them."""
    return max(1, min(MOST_BYTES // (8 * size), max(LEAST_ROWS, -(-n // TASKS))))


def together(rows: DataFrame, places: int) -> DataFrame:
    """``rows(place, visits, ...)`` with a partition for each place, those at home before those that visit."""
    return rows.repartitionById(places, "place").sortWithinPartitions("place", "visits")


def doubles(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors stored as bytes."""
    return np.frombuffer(b"".join(column.to_pylist())).reshape(-1, size)


def meetings(batches: Iterator[pa.RecordBatch], hold: Callable[[pa.Table], object]) -> Iterator[tuple[object, pa.Table, bool]]:
    """What ``hold`` makes of all rows at home in a place, with those rows (and true), then with each batch of visitors (and false).

    Takes the rows of ``together``; only one place and one batch are held at a time.
    """
    here, waiting, home = None, [], None
    for batch in batches:
        keys = batch.column("place").to_numpy() * 2 + batch.column("visits").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            place, visits = divmod(int(keys[begin]), 2)
            part = pa.Table.from_batches([batch.slice(begin, end - begin)])
            if waiting and (visits or place != here):
                whole, waiting = pa.concat_tables(waiting), []
                home = hold(whole)
                yield home, whole, True
            if place != here:
                here, home = place, None
            if not visits:
                waiting.append(part)
            elif home is not None:
                yield home, part, False
    if waiting:
        whole = pa.concat_tables(waiting)
        yield hold(whole), whole, True

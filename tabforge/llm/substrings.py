"""Removal of word passages that an earlier document already holds.

Every window of consecutive words gets a Rabin-Karp hash.  Tasks reduce their
windows to the distinct ones with the smallest document each, pack them by
hash range, and Spark shuffles those packs.  Whoever holds a range finds the
windows seen in several documents and names them to all but the first of
these.  A frequent window costs one entry for each task, whatever its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.textscan import mix, rolling, scan, slices, window_starts

#: Windows that a task sorts together; 12 bytes each, and as much again while sorting.
BLOCK_WINDOWS = 2_000_000
#: Repeats found within a task travel in packs of this many.
PACK_WINDOWS = 50_000

_PACKS = "range int, known boolean, ids binary, places binary, hashes binary"
_ANSWERS = "group int, ids binary, hashes binary"
_REPEATS = "id long, repeats array<long>"


def _planes(hashes: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: the leading ones of sorted hashes then compress well."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplaned(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _pack(key: int, known: bool, ids: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> tuple:
    used, places = np.unique(places, return_inverse=True)
    small = np.uint16 if len(used) <= 1 << 16 else np.uint32
    width = bytes([np.dtype(small).itemsize])
    return key, known, np.diff(ids[used], prepend=0).tobytes(), width + places.astype(small).tobytes(), _planes(hashes)


def _unpack(ids: bytes, places: bytes, hashes: bytes) -> tuple[np.ndarray, np.ndarray]:
    places = np.frombuffer(places, np.uint16 if places[0] == 2 else np.uint32, offset=1)
    return np.cumsum(np.frombuffer(ids, np.int64))[places], _unplaned(hashes)


def _packs(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray, ranges: int) -> Iterator[tuple]:
    """Packs of one block: the first document of every distinct window, and all repeats within the block."""
    by_id = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    ids, again = np.unique(ids[by_id], return_inverse=True)  # rows with equal ids are one document
    rank[by_id] = again
    order = np.argsort(hashes)
    hashes, places = hashes[order], rank[places[order]]
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    first = np.minimum.reduceat(places, new)
    later = places != np.repeat(first, np.diff(new, append=len(hashes)))
    known_places, known = places[later], hashes[later]
    for at in range(0, len(known), PACK_WINDOWS):
        part = slice(at, at + PACK_WINDOWS)
        yield _pack(int(known[at] ^ np.uint64(at)) % ranges, True, ids, known_places[part], known[part])
    hashes = hashes[new]
    bounds = np.searchsorted(hashes, (np.arange(1, ranges) * ((1 << 64) // ranges)).astype(np.uint64))
    for key, (a, b) in enumerate(zip([0, *bounds], [*bounds, len(hashes)])):
        if b > a:
            yield _pack(key, False, ids, first[a:b], hashes[a:b])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    names = ["range", "known", "ids", "places", "hashes"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _windows(width: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, hashes, held, docs = [], [], [], 0, 0
        for batch in slices(batches, "text"):
            words = scan(batch.column("text"))
            ok = window_starts(words.first, width)
            starts = np.flatnonzero(ok)
            ids.append(batch.column("id").to_numpy())
            places.append(docs + np.searchsorted(words.first, starts, "right") - 1)
            hashes.append(rolling(words.hashes, width)[ok])
            held, docs = held + len(starts), docs + batch.num_rows
            if held >= BLOCK_WINDOWS:
                for row in _packs(*map(np.concatenate, (ids, places, hashes)), ranges):
                    yield _batch([row])
                ids, places, hashes, held, docs = [], [], [], 0, 0
        if held:
            for row in _packs(*map(np.concatenate, (ids, places, hashes)), ranges):
                yield _batch([row])

    return run


def _answers(ids: np.ndarray, hashes: np.ndarray, groups: int) -> pa.RecordBatch:
    """Repeats packed by groups of documents, so that a document isn't answered window by window."""
    group = (mix(ids.view(np.uint64)) % np.uint64(groups)).astype(np.int32)
    order = np.lexsort((ids, group))
    ids, hashes, group = ids[order], hashes[order], group[order]
    cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    ends = [*cuts[1:].tolist(), len(ids)]
    packs = [[x[a:b].tobytes() for a, b in zip(cuts, ends)] for x in (ids, hashes)]
    return pa.RecordBatch.from_arrays([pa.array(group[cuts]), *(pa.array(x, pa.binary()) for x in packs)], ["group", "ids", "hashes"])


def _repeats(groups: int):
    """Windows of one hash range that also start in a document with a smaller id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for batch in batches:
            for row in batch.select(["known", "ids", "places", "hashes"]).to_pylist():
                found = _unpack(row["ids"], row["places"], row["hashes"])
                if row["known"]:
                    yield _answers(*found, groups)
                else:
                    ids.append(found[0])
                    hashes.append(found[1])
        ids, hashes = np.concatenate(ids), np.concatenate(hashes)
        if len(ids):
            order = np.argsort(hashes)
            ids, hashes = ids[order], hashes[order]
            new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            later = ids != np.repeat(np.minimum.reduceat(ids, new), np.diff(new, append=len(ids)))
            yield _answers(ids[later], hashes[later], groups)

    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document that has repeats."""
    ids, hashes = [], []
    for batch in batches:
        for row in batch.select(["ids", "hashes"]).to_pylist():
            ids.append(np.frombuffer(row["ids"], np.int64))
            hashes.append(np.frombuffer(row["hashes"], np.int64))
    ids, hashes = np.concatenate(ids), np.concatenate(hashes)
    order = np.argsort(ids, kind="stable")
    ids, hashes = ids[order], hashes[order]
    new = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(ids)), pa.int32()), pa.array(hashes))
    yield pa.RecordBatch.from_arrays([pa.array(ids[new]), lists], ["id", "repeats"])


def _kept(width: int):
    """Cut the named windows, merged into the longest possible runs, out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            repeats = batch.column("repeats")
            marked = np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False))
            words = scan(batch.column("text").take(pa.array(marked)))
            windows = rolling(words.hashes, width)
            kept, totals, removed = [], [], []
            place = dict(zip(marked.tolist(), range(len(marked))))
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = (text or "").encode().split()  # splits at the six blanks only
                totals.append(len(own))
                if i in place:
                    at, end = words.first[place[i]], words.first[place[i] + 1]
                    named = repeats[i].values.to_numpy().view(np.uint64)
                    hit = np.flatnonzero(np.isin(windows[at : end - width + 1], named))
                    cover = np.zeros(len(own) + 1, np.int64)
                    np.add.at(cover, hit, 1)
                    np.add.at(cover, hit + width, -1)
                    own = list(compress(own, (np.cumsum(cover[:-1]) == 0).tolist()))
                removed.append(totals[-1] - len(own))
                kept.append(b" ".join(own).decode())
            out = [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(out, ["id", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 13) -> DataFrame:
    """``(id_column, n_words, n_removed, kept_text)`` for every row of ``docs``.

    A word goes if a window of ``width`` words around it also starts in a
    document with a smaller id.  Windows are judged on the input, so a passage
    keeps its first document.  Words are runs of anything but the six ASCII
    blanks; the kept ones are joined by one space.  A null text has no words.
    Rows without an id keep all words and take none from others; rows with
    equal ids count as one document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packs = texts.where("id is not null and text is not null").mapInArrow(_windows(width, ranges), _PACKS)
    repeats = packs.groupBy("range").applyInArrow(_repeats(ranges), _ANSWERS)
    named = repeats.groupBy("group").applyInArrow(_by_document, _REPEATS)
    out = texts.join(named, "id", "left").mapInArrow(_kept(width), "id long, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("id", id_column)

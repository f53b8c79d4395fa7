"""Packing of tokenised documents into training sequences of one length.

Documents are cut into full windows and one tail.  Tails are combined by their
lengths: non-negative least squares find how often to repeat each combination
of few lengths that fills a window, and a greedy pass packs what is left, cutting tails to fit.
Both work on the histogram of lengths, whose size doesn't depend on the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.store import written
from tabforge.llm.textscan import slices
from tabforge.llm.tokens import encode

END_ID = 0
#: Tails are cut at multiples of this many ids.
GRAIN = 16
#: Tails of one length that are numbered together.
RANGE_ROWS = 20_000
#: Most different combinations that one least-squares solution repeats.
MOST_COMBINATIONS = 250

_PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
#: Checksums of a tail up to every ``GRAIN`` ids let it be cut there later without its ids.
_MARKED = f"{_PIECES}, marks array<long>"
_PLACED = f"{_PIECES}, sequence_id long, offset long"


def combinations(window: int) -> np.ndarray:
    """Rows of three ``(length, times)`` pairs, flattened, that fill a window exactly.

    All pairs and triples of lengths, and each length repeated as often as it
    fits with one piece for the rest.
    """
    a, b = np.meshgrid(np.arange(1, window // 3 + 1), np.arange(1, window // 2 + 1), indexing="ij")
    c = window - a - b
    a, b, c = (x[(a <= b) & (b <= c)] for x in (a, b, c))
    one = np.ones_like(a)
    triples = np.stack([a, one, b, one, c, one], 1)
    a = np.arange(1, window // 2 + 1)
    one, none = np.ones_like(a), np.zeros_like(a)
    pairs = np.stack([a, one, window - a, one, none, none], 1)
    times, rest = np.divmod(window, a)
    repeated = np.stack([a, times, rest, (rest > 0).astype(int), none, none], 1)
    return np.concatenate([pairs, repeated, triples])


def solve_repeats(counts: np.ndarray, combos: np.ndarray) -> dict[int, float]:
    """Non-negative least squares by active set: repeats of few combinations whose lengths match ``counts``."""

    def column(k: int) -> np.ndarray:
        out = np.zeros(len(counts))
        np.add.at(out, combos[k, ::2], combos[k, 1::2])
        out[0] = 0
        return out

    active: list[int] = []
    columns, repeats = np.zeros((len(counts), 0)), np.zeros(0)
    scale = np.sqrt((combos[:, 1::2] ** 2).sum(1))
    while len(active) < MOST_COMBINATIONS:
        left = counts - columns @ repeats
        left[0] = 0
        gain = (left[combos[:, ::2]] * combos[:, 1::2]).sum(1) / scale
        gain[active] = 0
        new = []  # several combinations at once, none sharing a length
        used = np.zeros(len(counts), bool)
        for k in np.argsort(-gain)[:400]:
            lengths = combos[k, ::2][combos[k, 1::2] > 0]
            if gain[k] > 1 and not used[lengths].any():
                new.append(int(k))
                used[lengths] = True
            if len(new) == 25:
                break
        if not new:
            break
        active += new
        columns = np.column_stack([columns, *map(column, new)])
        repeats = np.append(repeats, np.zeros(len(new)))
        while True:
            best = np.linalg.lstsq(columns, counts, rcond=None)[0]
            low = best <= 1e-9
            if not low.any():
                repeats = best
                break
            falling = low & (repeats > best)
            step = min(1.0, (repeats[falling] / (repeats[falling] - best[falling])).min()) if falling.any() else 1.0
            repeats = repeats + step * (best - repeats)
            keep = repeats > 1e-9
            active = [k for k, stays in zip(active, keep) if stays]
            columns, repeats = columns[:, keep], repeats[keep]
            if not active:
                return {}
    return dict(zip(active, repeats))


@dataclass
class Slot:
    """Where parts of equally long tails go: part ``[start, start + length)`` of the tails numbered from ``first``."""

    tail: int
    first: int
    times: int
    start: int
    length: int
    sequence: int = 0
    offset: int = 0


class _Stock:
    """Tails, and what is left of cut ones, by length."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64).copy()
        self.left[0] = 0
        self.lots = {int(n): [Slot(int(n), 0, int(self.left[n]), 0, int(n))] for n in np.flatnonzero(self.left)}

    def take(self, length: int, times: int) -> list[Slot]:
        self.left[length] -= times
        out = []
        while times:
            lot = self.lots[length][-1]
            n = min(times, lot.times)
            out.append(replace(lot, times=n))
            lot.first, lot.times, times = lot.first + n, lot.times - n, times - n
            if not lot.times:
                self.lots[length].pop()
        return out

    def give(self, lot: Slot) -> None:
        self.left[lot.length] += lot.times
        self.lots.setdefault(lot.length, []).append(lot)


def plan_sequences(counts: np.ndarray) -> tuple[list[Slot], int]:
    """Slots for all tails, given the count of each length below the window, and the number of sequences."""
    window, stock, slots, sequences = len(counts), _Stock(counts), [], 0

    def fill(lengths: list[int], times: int, cut: tuple[int, int] | None = None) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            at = sequences
            for lot in stock.take(length, times):
                slots.append(replace(lot, sequence=at, offset=offset))
                at += lot.times
            offset += length
        if cut:
            at, (length, part) = sequences, cut
            for lot in stock.take(length, times):
                slots.append(replace(lot, length=part, sequence=at, offset=offset))
                stock.give(replace(lot, start=lot.start + part, length=length - part))
                at += lot.times
        sequences += times

    combos = combinations(window)
    for _ in range(6):
        before = stock.left.sum()
        solved = solve_repeats(stock.left.astype(float), combos) if before > window else {}
        for k, repeats in sorted(solved.items(), key=lambda x: -x[1]):
            lengths = np.repeat(combos[k, ::2], combos[k, 1::2])
            held, used = np.unique(lengths, return_counts=True)
            if times := min(int(repeats + 0.5), int((stock.left[held] // used).min())):
                fill(lengths.tolist(), times)
        if stock.left.sum() > 0.9 * before:
            break
    while stock.left.any():
        used, room, cut = np.zeros_like(stock.left), window, None
        while (fits := np.flatnonzero((stock.left > used)[: room + 1])).size:
            take = min(int(stock.left[fits[-1]] - used[fits[-1]]), room // int(fits[-1]))
            used[fits[-1]] += take
            room -= take * int(fits[-1])
        lengths = np.repeat(np.arange(window), used)[::-1].tolist()
        longer = np.flatnonzero(stock.left > used)
        if room >= GRAIN and longer.size:  # the rest of the window takes the front of one more tail
            cut = int(longer[-1]), room // GRAIN * GRAIN
            used[cut[0]] += 1
        held = np.flatnonzero(used)
        fill(lengths, int((stock.left[held] // used[held]).min()), cut)
    return slots, sequences


def _cut(path: str, window: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 12 << 20):
            ids, at = encode(batch.column("text"), path, END_ID)
            ids = ids.astype("<u4")
            sizes = np.diff(at)
            pieces = -(-sizes // window)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, sizes[doc] - start)
            raw, begin = memoryview(ids).cast("B"), at[:-1][doc] + start
            parts = [raw[4 * a : 4 * (a + n)] for a, n in zip(begin.tolist(), length.tolist())]
            held = [p.tobytes() for p in parts] if with_ids else [None] * len(parts)
            marks = [_marks(p) if n < window else None for p, n in zip(parts, length.tolist())]
            out = [batch.column("id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array([zlib.crc32(p) for p in parts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*out, pa.array(sizes[doc]), pa.array(held, pa.binary()), pa.array(marks, pa.list_(pa.int64()))], [c.split()[0] for c in _MARKED.split(", ")])

    return run


def _marks(ids: memoryview) -> list[int]:
    out, state = [0], 0
    for at in range(0, len(ids) - 4 * GRAIN + 1, 4 * GRAIN):
        out.append(state := zlib.crc32(ids[at : at + 4 * GRAIN], state))
    return out


def _crc_between(before: int, upto: int, ids: int) -> int:
    """Checksum of ``ids`` ids from the checksums of what is before them and of both together."""
    blank = bytes(4 * ids)
    return upto ^ zlib.crc32(blank, before) ^ zlib.crc32(blank)


def _placed(slots: dict[int, list[Slot]]):
    """The pieces that numbered tails of each length end up in."""

    def piece(row: dict, slot: Slot) -> tuple:
        whole = slot.length == row["length"]
        end = slot.start + slot.length
        upto = row["ids_crc32"] if end == row["length"] else row["marks"][end // GRAIN]
        crc = row["ids_crc32"] if whole else _crc_between(row["marks"][slot.start // GRAIN], upto, slot.length)
        ids = row["ids"] and row["ids"][4 * slot.start : 4 * end]
        sequence = 2 * (slot.sequence + row["number"] - slot.first)
        return row["id"], row["start"] + slot.start, slot.length, crc, row["doc_tokens"], ids, sequence, slot.offset

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _PLACED.split(", ")]
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        for batch in batches:
            order = np.lexsort((batch.column("number").to_numpy(), batch.column("length").to_numpy()))
            batch = batch.take(pa.array(order))
            length, number, rows, out = batch.column("length").to_numpy(), batch.column("number").to_numpy(), batch.to_pylist(), []
            for own in np.unique(length).tolist():
                a, b = np.searchsorted(length, [own, own + 1])
                for slot in slots[own]:
                    c, d = a + np.searchsorted(number[a:b], [slot.first, slot.first + slot.times])
                    out += [piece(row, slot) for row in rows[c:d]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", window: int = 1024, with_ids: bool = True
) -> DataFrame:
    """One row for each piece: ``(id_column, start, length, ids_crc32, doc_tokens, ids, sequence_id, offset)``.

    ``tokenizer`` is a file of byte-pair ranks that every executor can open.
    A document's ids end with one id 0; a null text has only that.  ``ids``
    holds a piece's ids as unsigned 32-bit little-endian numbers, or null
    without ``with_ids``.  Pieces of a sequence lie side by side from offset 0;
    what a sequence lacks to ``window`` is padding.  Rows with equal or null
    ids are packed one by one like all others.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = written(texts.mapInArrow(_cut(tokenizer, window, with_ids), _MARKED), "pieces")
    counts = np.zeros(window, np.int64)
    for length, n in pieces.where(F.col("length") < window).groupBy("length").count().collect():
        counts[length] = n
    plan, _ = plan_sequences(counts)
    slots: dict[int, list[Slot]] = {}
    for slot in plan:
        slots.setdefault(slot.tail, []).append(slot)

    columns = pieces.columns
    full = pieces.where(F.col("length") == window).drop("marks")
    full = full.withColumns({"sequence_id": F.monotonically_increasing_id() * 2 + 1, "offset": F.lit(0).cast("long")})
    ranges = -(-max(int(counts.sum()), 1) // RANGE_ROWS)
    tails = pieces.where(F.col("length") < window)
    tails = tails.withColumn("range", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(ranges)))
    totals = tails.groupBy("length", "range").count()
    ahead = Window.partitionBy("length").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("length", "range", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "range").orderBy("id", "start", "ids_crc32")
    tails = tails.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["length", "range"])
    tails = tails.select(*columns, (F.col("place") + F.col("before")).alias("number"))
    tails = tails.mapInArrow(_placed(slots), _PLACED)
    return full.unionByName(tails).withColumnRenamed("id", id_column)

"""Packing of whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut.  What goes together is decided
on the histogram of lengths by bin completion: the largest piece left is given
the best companions, branch by branch, and every branch is finished by best
fit, so that there is always a full solution to beat.  The histogram has one
count per length, whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.places import with_places
from tabforge.llm.store import written
from tabforge.llm.textscan import slices
from tabforge.llm.wordtokens import load

END_ID = 1
#: Branches that are followed before the best solution so far is taken.
MOST_BRANCHES = 200
#: Fillings that are looked at for one branch.
MOST_FILLINGS = 500

#: Sequences filled alike: pairs of a length and how many pieces of it follow each other, and how many sequences.
Filling = tuple[tuple[tuple[int, int], ...], int]


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Every piece, longest first, goes where it leaves the least room; equal sequences are filled together."""
    window = len(counts) - 1
    rooms: dict[int, list[Filling]] = {}
    open_rooms = 0  # bit r is set while a sequence has room r

    def put(room: int, filling: Filling) -> None:
        nonlocal open_rooms
        if filling[1]:
            rooms.setdefault(room, []).append(filling)
            open_rooms |= 1 << room

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fitting = open_rooms >> length
            if not fitting:
                each = window // length
                full, rest = divmod(left, each)
                put(window - each * length, (((length, each),), full))
                put(window - rest * length, (((length, rest),), int(rest > 0)))
                break
            room = length + (fitting & -fitting).bit_length() - 1
            held, times = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
            each = min(room // length, left)
            full = min(times, left // each)
            put(room, (held, times - full))
            put(room - each * length, ((*held, (length, each)), full))
            left -= each * full
    return [filling for fillings in rooms.values() for filling in fillings]


def fewest(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below (Martello and Toth's second bound)."""
    window = len(counts) - 1
    lengths = np.arange(window + 1)
    number, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * lengths))
    half = window // 2 + 1  # of two pieces this long or longer, each needs its own sequence
    least = np.arange(1, half)
    alone = number[-1] - number[window - least + 1]
    middle = number[window - least + 1] - number[half]
    room = middle * window - (total[window - least + 1] - total[half])
    small = total[half] - total[least]
    needed = alone + middle + np.maximum(0, -((room - small) // window))
    return int(max(needed.max(initial=0), -(-total[-1] // window)))


def companions(counts: np.ndarray, longest: int, most_waste: int) -> list[tuple[int, ...]]:
    """Pieces that fill the room beside the longest one up to ``most_waste``, least waste first.

    Left out are dominated fillings: those where a longer piece fits in the
    place of one of theirs, or a single one in the place of two.  Long pieces
    are tried first, and ``MOST_FILLINGS`` fillings at most.
    """
    left = counts.copy()
    left[longest] -= 1
    space = len(counts) - 1 - longest
    fit = np.where(left[: space + 1] > 0, np.arange(space + 1), 0)
    fit = np.maximum.accumulate(fit).tolist()  # the longest piece that fits each room
    seen, found = 0, []

    def dominated(held: tuple[int, ...], room: int) -> bool:
        for i, x in enumerate(held):
            longer = fit[min(x + room, space)]
            if longer > x and left[longer] > held.count(longer):
                return True
            for y in held[i + 1 :]:
                longer = fit[min(x + y + room, space)]
                if longer >= x + y and left[longer] > held.count(longer):
                    return True
        return False

    def fill(held: tuple[int, ...], room: int, upto: int) -> None:
        nonlocal seen
        length = fit[min(room, upto)]
        if not length:
            seen += 1
            if room <= most_waste and not dominated(held, room):
                found.append((room, held))
        while length and seen < MOST_FILLINGS:
            if left[length] > held.count(length):
                fill((*held, length), room - length, length)
            length = fit[length - 1]

    fill((), space, space)
    return [held for _, held in sorted(found, key=lambda x: (x[0], len(x[1])))]


def plan_sequences(counts: np.ndarray, most_branches: int = MOST_BRANCHES) -> list[Filling]:
    """Fillings that hold ``counts[n]`` pieces of each length ``n`` up to ``len(counts) - 1``.

    Depth first through the companions of the longest piece left.  A branch
    ends when the room it has wasted, or the least number of sequences for
    its rest, rules out fewer sequences than the best solution has.  A filling
    is repeated for half of the pieces that allow it, at least once.
    """

    def size(fillings: list[Filling]) -> int:
        return sum(times for _, times in fillings)

    window, total = len(counts) - 1, int(counts @ np.arange(len(counts)))
    best = best_fit(counts)
    goal, branches = fewest(counts), 0
    open_ = [(counts, [], 0)]
    while open_ and size(best) > goal and branches < most_branches:
        left, done, wasted = open_.pop()
        spare = (size(best) - 1) * window - total - wasted
        if spare < 0 or not left.any() or size(done) + fewest(left) >= size(best):
            continue
        branches += 1
        finished = best_fit(left)
        if size(done) + size(finished) < size(best):
            best = done + finished
        longest, further = int(np.flatnonzero(left)[-1]), []
        for others in companions(left, longest, spare):
            lengths, each = np.unique([longest, *others], return_counts=True)
            times = max(1, int((left[lengths] // each).min()) // 2)
            rest = left.copy()
            rest[lengths] -= each * times
            filling = tuple(zip(lengths[::-1].tolist(), each[::-1].tolist())), times
            further.append((rest, [*done, filling], wasted + times * (window - int(lengths @ each))))
        open_ += reversed(further)
    return best


_PIECES = "id long, piece int, start long, length long, ids_crc32 long, ids binary"


def _cut(path: str, window: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 12 << 20):
            ids, at = load(path).encode(batch.column("text"), END_ID)
            sizes = np.diff(at)
            pieces = -(-sizes // window)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(window, sizes[doc] - piece * window)
            raw, begin = memoryview(ids).cast("B"), at[:-1][doc] + piece * window
            parts = [raw[4 * a : 4 * (a + n)] for a, n in zip(begin.tolist(), length.tolist())]
            held = pa.array([bytes(p) for p in parts] if with_ids else [None] * len(parts), pa.binary())
            out = [batch.column("id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * window), pa.array(length), pa.array([zlib.crc32(p) for p in parts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*out, held], [c.split()[0] for c in _PIECES.split(", ")])

    return run


def _slots(fillings: list[Filling], window: int) -> np.ndarray:
    """Rows ``(length, first, each, sequence, offset)``: pieces of one length, numbered from ``first``, take ``each`` places per sequence."""
    taken, rows, sequence = np.zeros(window + 1, np.int64), [], 0
    for held, times in fillings:
        offset = 0
        for length, each in held:
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def _placed(slots: np.ndarray):
    length, first, each, sequence, offset = slots
    keys = (length << 48) + first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, number = batch.column("length").to_numpy(), batch.column("place").to_numpy()
            slot = np.searchsorted(keys, (own << 48) + number, "right") - 1
            row, column = np.divmod(number - first[slot], each[slot])
            out = [batch.column(c.split()[0]) for c in _PIECES.split(", ")]
            out += [pa.array(sequence[slot] + row), pa.array(offset[slot] + column * own)]
            yield pa.RecordBatch.from_arrays(out, [c.split()[0] for c in _PIECES.split(", ")] + ["sequence_id", "offset"])

    return run


def pack_whole_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", window: int = 4096, with_ids: bool = True
) -> DataFrame:
    """One row for each piece: ``(id_column, piece, start, length, ids_crc32, ids, sequence_id, offset)``.

    ``tokenizer`` is a file for the tokenizers library that every executor can
    open; it must drop white space.  A document's ids end with one id 1; a
    null text has only that.  Documents longer than ``window`` are cut into
    pieces of that length and a rest; all others stay whole.  ``ids`` holds a
    piece's ids as unsigned 32-bit little-endian numbers, or null without
    ``with_ids``.  Pieces of a sequence lie side by side from offset 0.  Rows
    with equal or null ids are packed one by one like all others.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = written(texts.mapInArrow(_cut(tokenizer, window, with_ids), _PIECES), "pieces")
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots = _slots(plan_sequences(counts), window)
    placed = with_places(pieces, ["length"], ["id", "piece", "ids_crc32"])
    return placed.mapInArrow(_placed(slots), f"{_PIECES}, sequence_id long, offset long").withColumnRenamed("id", id_column)

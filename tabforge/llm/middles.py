"""Fill-in-the-middle rearrangement of training documents.

A text is cut at two token boundaries and its middle moves to the end, so that
a model learns to write what is missing between two given parts.  Where the
boundaries lie is kept in a learned index: straight lines that predict each
boundary from its rank, and the small differences that make it exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.textscan import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A line may miss a boundary by so many bytes, which keeps each difference in one byte.
MOST_OFF = 100

_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True


@dataclass(frozen=True)
class RankIndex:
    """Increasing offsets by rank, as line segments and a one-byte difference for each rank."""

    starts: np.ndarray
    bases: np.ndarray
    slopes: np.ndarray
    differences: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray) -> RankIndex:
        """Cover all offsets, each segment reaching as far as one line stays within ``MOST_OFF``."""
        starts, slopes, at, n = [], [], 0, len(offsets)
        while at < n:
            low, high, end, width = -np.inf, np.inf, at + 1, 256
            while end < n:
                rise, run = offsets[end : end + width] - offsets[at], np.arange(end, min(end + width, n)) - at
                most = np.minimum(np.minimum.accumulate((rise + MOST_OFF) / run), high)
                least = np.maximum(np.maximum.accumulate((rise - MOST_OFF) / run), low)
                fits = int(np.searchsorted(least > most, True))
                if fits:
                    low, high, end = least[fits - 1], most[fits - 1], end + fits
                if fits < len(run):
                    break
                width *= 2
            starts.append(at)
            slopes.append((low + high) / 2 if end > at + 1 else 0.0)
            at = end
        starts, slopes = np.array(starts, np.int64), np.array(slopes)
        lines = cls(starts, offsets[starts], slopes, np.zeros(0, np.int8))
        return cls(*(lines.starts, lines.bases, lines.slopes), (offsets - lines.predicted(np.arange(n))).astype(np.int8))

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, "right") - 1
        return self.bases[line] + np.rint(self.slopes[line] * (ranks - self.starts[line])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self.predicted(ranks) + self.differences[ranks]


def boundaries(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens end in joined UTF-8 texts that start at ``at``, and the rank of each text's start.

    A token is a run of ASCII letters or any other single character.
    """
    letter = _LETTER[data]
    ends = np.ones(len(data), bool)
    ends[:-1] = (data[1:] & 0xC0) != 0x80  # the next byte starts a character
    ends[:-1] &= ~(letter[:-1] & letter[1:])
    inner = at[(at > 0) & (at < len(data))]
    ends[inner - 1] = True
    found = np.append(0, np.flatnonzero(ends) + 1)
    return found, np.searchsorted(found, at)


_RESULT = "id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, at = text_bytes(batch.column("text"))
        found, first = boundaries(data, at)
        n = np.diff(first)
        index = RankIndex.fit(found)
        draws = np.stack([batch.column(c).to_numpy() % (n + 1) for c in ("one", "other")])
        cuts = index.offsets(first[:-1] + np.sort(draws, axis=0))
        raw, forms, rows = memoryview(np.ascontiguousarray(data)), batch.column("form").to_pylist(), []
        for form, a, b, c, d in zip(forms, at[:-1].tolist(), *cuts.tolist(), at[1:].tolist()):
            if form == "plain":
                rows.append((None, None, str(raw[a:d], "utf-8")))
                continue
            prefix, middle, suffix = (str(part, "utf-8") for part in (raw[a:b], raw[b:c], raw[c:d]))
            parts = (PREFIX, prefix, SUFFIX, suffix) if form == "psm" else (SUFFIX, suffix, PREFIX, prefix)
            rows.append((len(prefix), len(middle), "".join((*parts, MIDDLE, middle))))
        chars = [pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)]
        out = [batch.column("id"), pa.array(n), batch.column("form"), *chars, pa.array([r[2] for r in rows], pa.string())]
        yield pa.RecordBatch.from_arrays(out, [c.split()[0] for c in _RESULT.split(", ")])


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """``(id_column, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    ``n`` counts the text's tokens.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``, the unchanged text:
    a share of the documents, empty and null texts (output: empty), and texts
    that hold one of the marks themselves.  Cuts and forms follow from the seed
    and the id alone, so rows with equal ids are cut by the same draws, and so
    are all without an id.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    id_ = F.col(id_column).cast("long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")

    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (draw(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(id_.alias("id"), text.alias("text"), digest.alias("digest"))
    rows = rows.select("id", "text", draw(0).alias("one"), draw(1).alias("other"), form.alias("form"))
    return rows.mapInArrow(_rearranged, _RESULT).withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))

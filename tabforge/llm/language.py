"""Language identification with string kernels.

Two texts are similar if they hold the same n-grams: the blended spectrum
kernel adds up, for each n-gram length, the share of n-grams present in both.
A one-versus-rest kernel ridge regression on Nystroem landmarks learns from a
bounded sample.  Its kernel expansion is a linear map of presence vectors, so
whole batches are scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.store import use_text_batches
from tabforge.llm.textscan import slices, text_bytes

UNKNOWN = "und"
#: Labelled documents that training reads for each language, and landmarks in all.
SAMPLE_DOCUMENTS, LANDMARKS = 300, 256
#: Cells for n-grams of one, two and three bytes.
CELLS = (1 << 8, 1 << 12, 1 << 13)
RIDGE = 1e-3
#: Bytes of text that a task classifies at once.
SLICE_BYTES = 1 << 20
_ROWS = 256


def _fold_table() -> np.ndarray:
    """Lower case for ASCII letters; one value for everything else that is no letter."""
    fold = np.arange(256, dtype=np.uint8)
    fold[:128] = ord(" ")
    for letter in range(ord("a"), ord("z") + 1):
        fold[letter] = fold[letter - 32] = letter
    return fold


_FOLD = _fold_table()


def presence(texts: pa.Array) -> np.ndarray:
    """One row for each text: its n-grams present, each length scaled to norm one in the blend."""
    data, at = text_bytes(texts)
    folded = _FOLD[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    folded[accented] += 32  # capital letters with accents
    rows = np.repeat(np.arange(len(texts)), np.diff(at))
    left = np.repeat(at[1:], np.diff(at)) - np.arange(len(data))
    out, first, code = np.zeros((len(texts), sum(CELLS)), np.float32), 0, np.zeros(len(data), np.uint32)
    for n, cells in enumerate(CELLS, 1):
        code = code[: len(data) - n + 1] * np.uint32(257) + folded[n - 1 :]
        whole = left[: len(code)] >= n
        cell = (code * np.uint32(2654435761)) >> np.uint32(32 - cells.bit_length() + 1)
        block = out[:, first : first + cells]
        block[rows[: len(code)][whole], cell[whole]] = 1
        block /= np.sqrt(np.maximum(block.sum(1, keepdims=True), 1) * len(CELLS))
        first += cells
    return out


@dataclass(frozen=True)
class Classifier:
    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score between 0 and 1."""
        scores = presence(texts) @ self.weights + self.offset
        return [self.languages[k] for k in scores.argmax(1)], np.clip(scores.max(1), 0, 1).astype(float)


def fit(texts: pa.Array, labels: list[str], landmarks: int = LANDMARKS) -> Classifier:
    """Kernel ridge regression on the landmarks' span, one regression for each language."""
    languages = sorted(set(labels))
    targets = (np.array(labels)[:, None] == np.array(languages)).astype(np.float64)
    marks = presence(texts.take(pa.array(np.random.default_rng(24).permutation(len(texts))[:landmarks])))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    spread = vectors[:, kept] / np.sqrt(values[kept])
    features = np.concatenate([presence(texts[i : i + _ROWS]) @ marks.T for i in range(0, len(texts), _ROWS)]) @ spread
    middle, offset = features.mean(0), targets.mean(0)
    centred = features - middle
    inner = centred.T @ centred + RIDGE * len(texts) * np.eye(kept.sum())
    solved = np.linalg.solve(inner, centred.T @ (targets - offset))
    return Classifier(languages, (marks.T @ (spread @ solved)).astype(np.float32), (offset - middle @ solved).astype(np.float32))


def training_sample(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> DataFrame:
    """``(id, text, label, place)`` of at most ``SAMPLE_DOCUMENTS`` documents of each language, in no order.

    The ids are picked first and sent to every task, so only the texts of these
    documents leave the tasks that read them.  There are never more ids than
    texts, which ``train`` gathers on the driver.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label"))
    usable = rows.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = usable.select("id", "label").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCUMENTS)
    return usable.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").withColumn("place", F.xxhash64("id"))


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> Classifier | None:
    """Fit on at most ``SAMPLE_DOCUMENTS`` documents of each language, the same ones in every run.

    Rows without text, letter or label are not used; None if nothing is left.
    """
    found = training_sample(labelled, id_column, text_column, label_column).toArrow()
    found = found.sort_by([(c, "ascending") for c in ("place", "id", "text")])
    return fit(found["text"].combine_chunks(), found["label"].to_pylist()) if found.num_rows else None


def _predicted(model: Classifier | None, text_column: str, names: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for wide in slices(batches, text_column, SLICE_BYTES):
            for at in range(0, wide.num_rows, _ROWS):
                batch = wide.slice(at, _ROWS)
                texts = batch.column(text_column)
                languages, scores = model.predict(texts) if model else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
                out = [pc.if_else(letters, pa.array(languages), UNKNOWN), pc.if_else(letters, pa.array(scores), 0.0)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *out], [*batch.schema.names, *names])

    return run


def identify(docs: DataFrame, model: Classifier | None, text_column: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the language of every whole text and its score, in columns ``names``.

    Columns of these names are replaced.  A text that is null or has no letter
    is ``und`` with score 0, and so is every text without a model.
    """
    use_text_batches(docs.sparkSession)
    docs = docs.drop(*names)
    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_predicted(model, text_column, names), f"{kinds}, {names[0]} string, {names[1]} double")

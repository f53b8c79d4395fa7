"""Token ids of whole texts from a tokenizer that drops white space, each distinct word encoded once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabforge.llm.textscan import scan

#: Stands alone between words that are encoded together.
_BAR = "|"
#: Distinct words that a worker process remembers before it starts afresh.
MOST_WORDS = 1 << 21


class WordTokens:
    """Ids of words, kept from one batch to the next.

    For tokenizers whose normaliser and splitter never look across white
    space.  Words end at ASCII blanks; what they hold besides, marks with a
    meaning of their own included, is left to the tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        (self.bar,) = self.tokenizer.encode(_BAR, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.array([_BAR not in w for w in words], bool)
        joined = f" {_BAR} ".join(w for w in words if _BAR not in w)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.append(np.flatnonzero(ids == self.bar), len(ids))[: int(plain.sum())]
        starts = np.append(0, ends[:-1] + 1)[: len(ends)]
        begin, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        begin[plain], size[plain] = starts, ends - starts
        own = [e.ids for e in self.tokenizer.encode_batch_fast([w for w in words if _BAR in w], add_special_tokens=False)]
        sizes = np.array([len(x) for x in own], np.int64)
        begin[~plain], size[~plain] = len(ids) + np.cumsum(sizes) - sizes, sizes
        hashes = np.concatenate([self.hashes, hashes])
        begin, size = np.concatenate([self.begin, begin + len(self.pool)]), np.concatenate([self.size, size])
        self.pool = np.concatenate([self.pool, ids, np.array([i for x in own for i in x], np.uint32)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.begin, self.size = hashes[order], begin[order], size[order]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text closed by ``end``, and where each text starts; null counts as empty."""
        words = scan(texts)
        distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        near = at < len(self.hashes)
        new[near] = self.hashes[at[near]] != distinct[near]
        if new.any():
            raw = memoryview(np.ascontiguousarray(words.data))
            spans = zip(words.starts[example[new]].tolist(), words.ends[example[new]].tolist())
            self._learn(distinct[new], [str(raw[a:b], "utf-8") for a, b in spans])
            at = np.searchsorted(self.hashes, distinct)
        begin, size = self.begin[at][which], self.size[at][which]
        totals = np.append(0, np.cumsum(size))[words.first]  # ids before each text's words
        starts = totals + np.arange(len(totals))
        places = np.arange(int(size.sum())) + np.repeat(begin - (np.cumsum(size) - size), size)
        ids = np.full(int(starts[-1]), end, "<u4")
        inside = np.ones(len(ids), bool)
        inside[starts[1:] - 1] = False
        ids[inside] = self.pool[places]
        return ids, starts


@lru_cache(1)
def load(path: str) -> WordTokens:
    return WordTokens(path)

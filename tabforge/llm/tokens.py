"""Byte-level BPE over Arrow string columns, each distinct word encoded once per slab."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tabforge.llm.textscan import mix, scan

END_OF_TEXT = "<|endoftext|>"
#: Where a text may be cut without changing its tokens: words take the one blank before them.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond the six ASCII blanks; texts that hold it are encoded whole.
_OTHER_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|<\|endoftext\|>"


@lru_cache(2)
def load(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding in a file of ranks, and the byte length of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    lengths = np.zeros(len(ranks) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return encoding, lengths


def encode(texts: pa.Array, path: str, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts in a row, and where each text starts; ``end`` closes every text."""
    encoding, lengths = load(path)
    words = scan(texts)
    data, starts, ends, first = words.data, words.starts, words.ends, words.first
    sizes = np.diff(first)
    gaps = starts - np.append(0, ends[:-1])[: len(starts)]
    opening = first[:-1][sizes > 0]
    regular = gaps == 1
    regular[opening] = False
    before = np.where(regular, data[np.maximum(starts - 1, 0)] if len(data) else 0, 0).astype(np.uint64)
    keys, which = np.unique(mix(words.hashes[regular] ^ before[regular]), return_inverse=True)
    example = np.zeros(len(keys), np.int64)
    example[which] = np.flatnonzero(regular)
    widths = ends[example] - starts[example] + 1
    joined = data[np.repeat(starts[example] - 1 - (np.cumsum(widths) - widths), widths) + np.arange(widths.sum())].tobytes()
    known = np.array(encoding.encode_ordinary(joined.decode()), np.uint32)
    at = np.append(0, np.cumsum(lengths[known]))
    cuts = np.searchsorted(at, np.append(0, np.cumsum(widths)))
    # every word in order: a slice of `known`, or of the few encoded on their own
    begin, size = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    begin[regular], size[regular] = cuts[:-1][which], np.diff(cuts)[which]
    extra, held, seen = [], len(known), {}

    def own(text: bytes) -> tuple[int, int]:
        nonlocal held
        if text not in seen:
            ids = encoding.encode_ordinary(text.decode())
            seen[text] = held, len(ids)
            extra.extend(ids)
            held += len(ids)
        return seen[text]

    offsets = np.append(0, np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts.cast(pa.large_binary())]))
    heads = dict(zip(opening.tolist(), offsets[:-1][sizes > 0].tolist()))
    for i in np.flatnonzero(~regular).tolist():
        begin[i], size[i] = own(data[heads.get(i, ends[i - 1]) : ends[i]].tobytes())
    slices, counts = [], []  # of each text
    whole = pc.match_substring_regex(texts, _OTHER_SPACE).fill_null(False).to_pylist()
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        if whole[i]:
            ids = encoding.encode(texts[i].as_py(), allowed_special="all")
            part = (np.array([held]), np.array([len(ids)]))
            extra.extend(ids)
            held += len(ids)
        else:
            part = (begin[a:b], size[a:b])
            tail = data[ends[b - 1] if b > a else offsets[i] : offsets[i + 1]].tobytes()
            if tail:
                here = own(tail)
                part = (np.append(part[0], here[0]), np.append(part[1], here[1]))
        if end is not None:
            here = seen.get(None) or seen.setdefault(None, (held, 1))
            if here[0] == held:
                extra.append(end)
                held += 1
            part = (np.append(part[0], here[0]), np.append(part[1], 1))
        slices.append(part)
        counts.append(int(part[1].sum()))
    begin, size = (np.concatenate([s[k] for s in slices]) for k in (0, 1))
    pool = np.append(known, np.array(extra, np.uint32))
    places = np.arange(size.sum()) + np.repeat(begin - np.append(0, np.cumsum(size)[:-1]), size)
    return pool[places], np.append(0, np.cumsum(counts))

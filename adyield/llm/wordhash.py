"""Hashes of words and of word runs for whole Arrow batches of texts, without a Python loop.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. A word's hash is
a polynomial over its bytes, taken from one running sum over the batch and then mixed; the
hash of a run of words combines the hashes of its words by position. All hashes have 64 bits
and depend on the words alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 16

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every bit of the input changes about half the bits of the output."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts; a null has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The batch's bytes, the start and end of every word in them, and each text's first word.

    The last array has one entry more than there are texts: text i has words first[i] up to
    first[i + 1].
    """
    raw, offsets = text_bytes(texts)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[raw]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # Two texts that touch without white space between them are still two words.
    seams = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    seams = seams[inside[seams] & inside[seams + 1]]
    begins[seams] = stops[seams] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return raw, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the batch, and each text's first word (see word_spans)."""
    raw, starts, ends, first = word_spans(texts)
    out = np.zeros(len(starts), dtype=np.uint64)
    # Slices of the batch end between words, so that memory does not follow the longest text.
    at = 0
    while at < len(starts):
        low = starts[at]
        upto = max(np.searchsorted(ends, low + _STEP, side="right"), at + 1)
        high = ends[upto - 1]
        if high - low > _STEP:
            out[at] = _long_word(raw[low:high])
        else:
            sums = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum(_LOWER[raw[low:high]] * _UP[: high - low], out=sums[1:])
            a, b = starts[at:upto] - low, ends[at:upto] - low
            out[at:upto] = (sums[b] - sums[a]) * _DOWN[a]
        at = upto
    return mixed(out), first


def _long_word(raw: np.ndarray) -> np.uint64:
    """The same polynomial for a single word that is longer than a slice."""
    total, scale = 0, 1
    for i in range(0, len(raw), _STEP):
        part = _LOWER[raw[i : i + _STEP]]
        total += int((part * _UP[: len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * pow(_BASE, _STEP, 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def run_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of so many words that lies within one text.

    Returns the hashes and the index of each text's first run, as word_hashes does for words.
    """
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(_powers(0xD6E8FEB86659FD93, length)):
        total += words[k : k + n] * factor
    counts = np.diff(first)
    runs = np.maximum(counts - length + 1, 0)
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    return mixed(total[at], length), begin

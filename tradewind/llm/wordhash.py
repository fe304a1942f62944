"""Hashes of words and word runs, computed for whole Arrow batches at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Its hash is a polynomial over
random byte values, taken from running sums, so no Python object is made per
word.
"""

from __future__ import annotations

import ctypes
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text processed at a time; a longer document makes a slice of its own.  The arrays
#: made for a slice take up to a hundred times its bytes.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All bytes between words of letters and digits alone.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_EXACT = _VALUE.copy()
_VALUE[65:91] = _VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def run_hasher(data: np.ndarray, values: np.ndarray = _EXACT) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any byte runs of ``data``, given their starts and ends."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data)), out=sums[1:])
    back = _power(_INVERSE, len(data) + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts])


@dataclass
class Words:
    """The words of some texts: ``hashes``, byte spans in ``data``, and for text
    ``i`` the words ``first[i]:first[i + 1]`` and the bytes ``text[i]:text[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the offset of each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def plain_words(texts: pa.Array) -> Words:
    """Words of letters, digits and combining marks alone, by Unicode rules for case
    and punctuation; bytes and their places are those of the text so changed."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    foreign = pc.invert(pc.string_is_ascii(texts))
    if pc.any(foreign).as_py():
        changed = pa.array([unicodedata.normalize("NFC", t).casefold() for t in texts.filter(foreign).to_pylist()], pa.large_string())
        texts = pc.replace_with_mask(texts, foreign, pc.replace_substring_regex(changed, r"[^\p{L}\p{N}\p{M}]+", " "))
    return words_of(texts, PUNCTUATION)


def words_of(texts: pa.Array, between: np.ndarray = _SPACE) -> Words:
    """Words of all texts; ``between`` tells which byte values separate them."""
    data, text = text_bytes(texts)
    inside = ~between[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = text[1:] > text[:-1]
    before[text[:-1][full]] = False
    after[text[1:][full] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(run_hasher(data, _VALUE)(starts, ends), starts, ends, np.searchsorted(starts, text), text, data)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive hashes, by its first place."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += mix(hashes[k:k + n] + _STEP[k % 64]) * _STEP[(k * 7 + 3) % 64] if k >= 64 else hashes[k:k + n] * _STEP[k]
    return mix(total)


def shingles(words: Words, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word runs.  A shorter text
    has one for all its words, a text without words none."""
    runs = run_hashes(words.hashes, width)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        else:
            yield run_hashes(words.hashes[a:b], b - a)[:1] if b > a else runs[:0]


def _give_back() -> None:
    """Return freed memory to the system.  Python workers wait for their next task beside
    others that run, and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``size`` bytes of text, or one document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)
        del batch, sizes, block
        _give_back()

"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Words and word windows are identified by 64-bit
polynomial (Rabin-Karp) hashes taken from prefix sums, so no Python object is
made per word. Work goes in blocks of about a million bytes or words, which
bounds memory whatever the length of a text.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Functions of this module run inside Python workers; shipping them by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 20
#: Odd multipliers of the polynomial hashes: bytes in a word, words in a window (two independent ones).
BYTE_BASE = 0x9E3779B97F4A7C15
WINDOW_BASES = (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)
SPACES = b" \t\n\v\f\r"


class Words(NamedTuple):
    """``first[i]`` to ``first[i + 1]`` are the words of text i; starts and ends are byte positions in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's offset in them; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 * BLOCK):
    """Parts of a record batch with about ``limit`` bytes of text each, at least one row."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    blank = np.zeros(256, bool)
    blank[list(SPACES)] = True
    inside = ~blank[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1) modulo 2 ** 64."""
    if len(_POWERS.get(base, ())) < n:
        size = max(n, BLOCK + 256)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


def _span_hashes(values, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each span of a sequence; ``values(a, b)`` gives its numbers from a to b, spans are in order."""
    out = np.empty(len(starts), np.uint64)
    inverse = pow(base, -1, 1 << 64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(values(a, b) * powers(base, b - a), out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = (sums[e] - sums[s]) * powers(inverse, b - a)[s]
        i = j
    return out


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold_case`` A to Z count as a to z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
    if fold_case:
        table[65:91] = table[97:123]
    return mix(_span_hashes(lambda a, b: table[words.data[a:b]], words.starts, words.ends, BYTE_BASE)
               + (words.ends - words.starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width, which: int = 0) -> np.ndarray:
    """Rabin-Karp hash of the ``width`` words from each start (ascending); ``which`` picks one of two independent hashes."""
    width = np.broadcast_to(np.asarray(width, np.int64), starts.shape)
    return mix(_span_hashes(lambda a, b: hashes[a:b], starts, starts + width, WINDOW_BASES[which]) + width.astype(np.uint64))


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which a window of ``width`` words fits inside its text, and the number of each text's windows."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    return spread(first[:-1], counts), counts


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begins[i], begins[i] + 1, ... counts[i] numbers for each i, one after the other."""
    total = int(counts.sum())
    return np.arange(total, dtype=np.int64) + np.repeat(begins - (np.cumsum(counts) - counts), counts)


def signed(hashes: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed integers that Spark has."""
    return pa.array(hashes.view(np.int64))

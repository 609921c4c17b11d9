"""Words of UTF-8 texts as numpy arrays, for operators that read whole corpora.

Spark hands each task its texts as Arrow batches.  The functions here find the words of a batch,
and a 64-bit hash of each, with a few array operations per byte and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes that belong to words when only white space separates them.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BYTE_VALUES = np.random.default_rng(20260501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64; each process makes its own."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = (size >> 20) + 1 << 20
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash of bytes, or of 64-bit values, from which `range_hashes` takes the hash of any range."""
    values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _POWERS.upto(len(values) + 1)[0][:len(values)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of what stands from each start to each end; equal ranges have equal hashes anywhere."""
    _, down = _POWERS.upto(len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * down[starts])


@dataclass
class Words:
    """Words of some texts: `data` holds the bytes, A-Z in lower case, and text i has the words first[i]:first[i+1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return range_hashes(prefix_hashes(self.data), self.starts, self.ends)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def joined(words: Words, begin: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words with a space behind each word and a newline behind the text.

    Returns the bytes, the end of each word in them, and where each text begins and the last ends.  `begin`
    puts so many newlines before each text.
    """
    sizes = words.ends - words.starts
    after = np.concatenate([[0], np.cumsum(sizes + 1)])
    rows = np.arange(len(words.first))
    offsets = after[words.first] + rows * (begin + 1)
    ends = after[1:] - 1 + words.rows() * (begin + 1) + begin
    out = np.zeros(offsets[-1], np.uint8)
    out[ends] = 32
    out[offsets[1:] - 1] = 10
    for k in range(begin):
        out[offsets[:-1] + k] = 10
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    out[out == 0] = words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    return out, ends, offsets


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins and the last ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words are the longest runs of `word_bytes` within a text."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    inside = word_bytes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets), offsets)


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that memory per step is bounded by the longest text or `most_bytes`."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to

"""Words of whole text columns as numpy arrays, computed on Arrow buffers inside tasks.

A word is a run of bytes other than space and the control characters tab to carriage return
(`[^\\x20\\x09-\\x0D]+`); other white space, such as a no-break space, belongs to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
KEPT_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 4 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that a slice holds few megabytes of text, or one longer text."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
    group = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


class Words:
    """Word boundaries of a text column. Null texts have no words.

    `data` holds the bytes of all texts; word i is `data[starts[i]:ends[i]]`; the words of row r
    are those from `first[r]` up to `first[r + 1]`.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        texts = pa.concat_arrays([texts])
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.empty(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~SPACES[data]
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = self.bounds[1:-1]  # adjacent texts do not share a word
        joined = edges[inside[edges] & inside[edges + 1]]
        begins[joined] = stops[joined] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """Each word's row."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, eight bytes a step."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lanes = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        left = self.ends - self.starts
        out = mix(left.astype(np.uint64) + MULTIPLIER)
        at, which = self.starts, None
        while len(left):
            lane = lanes[at] & KEPT_BYTES[np.minimum(left, 8)]
            if which is None:
                out = mix(out ^ lane)
            else:
                out[which] = mix(out[which] ^ lane)
            more = np.flatnonzero(left > 8)
            which = more if which is None else which[more]
            at, left = at[more] + 8, left[more] - 8
        return out


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive hashes; entry i covers i to i + n - 1."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = out * MULTIPLIER + hashes[k : k + size]
    return mix(out)

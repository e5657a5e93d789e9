"""Words of Arrow text columns as byte spans with 64-bit hashes, computed for a whole batch at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Bytes hashed at once, so that the 64-bit products stay small even for one very long text.
HASH_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words that end at white space: all but space and tab to carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False
#: Bytes of words of ASCII digits, lower-case letters and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (the splitmix64 finaliser)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: `data[starts[i]:ends[i]]` is word i; text t has words `first[t]:first[t + 1]`.

    `offsets` says where each text begins in `data`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash a word, equal for equal words."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        if not len(out):
            return out
        factors = mix(np.arange(int((self.ends - self.starts).max())))
        cuts = np.flatnonzero(np.diff(self.starts // HASH_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(out)], strict=True):
            out[a:b] = _hash_spans(self.data, self.starts[a:b], self.ends[a:b], factors)
        return out

    def runs(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every `length` consecutive words inside one text, and the index of each run's first word."""
        n = len(hashes) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.arange(n)
        last = np.repeat(self.first[1:], self.counts)[:n]
        at = at[at + length <= last]
        return run_hash(hashes, at, length), at


def run_hash(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each position of `at` on."""
    out = np.full(len(at), length, dtype=np.uint64)
    for k in range(length):
        out = (out * np.uint64(0x9FB21C651E98DF25)) ^ hashes[at + k]
        out ^= out >> np.uint64(29)
    return mix(out)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, factors: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(before, sizes)
    values = (data[place + np.repeat(starts, sizes)].astype(np.uint64) + np.uint64(1)) * factors[place]
    return mix(np.add.reduceat(values, before))


def split_words(texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Words of each text: longest runs of the bytes that `inside` marks, after lower-casing A-Z. Null has none."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    data = _LOWER[data] if lower else data
    held = np.concatenate([[False], inside[data], [False]])
    before, after = held[:-2].copy(), held[2:].copy()
    edges = offsets[offsets < len(data)]
    before[edges] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(held[1:-1] & ~before)
    ends = np.flatnonzero(held[1:-1] & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with at most `limit` bytes of text or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end

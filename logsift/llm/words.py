"""Words of a text column as numpy arrays: where they lie and what they hash to.

A batch of texts is one run of UTF-8 bytes, so finding and hashing words takes a
few array operations for the whole batch instead of a loop over words.  Every
separator is an ASCII byte; bytes of longer characters therefore never match one,
and cutting bytes cuts the same words as cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Bytes of text that are hashed at a time; hashing takes some 30 bytes of memory for each.
PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0x2545F4914F6CDD1D)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# White space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

# Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """Words of a batch of texts.

    data: the texts' bytes; offsets: where each text begins in them, and the end;
    starts, ends: each word's place in data; hashes: 64 bits per word;
    first: the number of the first word of each text, and the number of words.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word]:self.ends[word]].tobytes()

    def texts(self, chosen: np.ndarray) -> list[str]:
        """The texts of one or more words, given that a space separates words."""
        sizes = self.ends[chosen] - self.starts[chosen] + 1
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[chosen] - ends + sizes, sizes) + np.arange(ends[-1])
        data = self.data[np.minimum(places, len(self.data) - 1)]
        data[ends - 1] = ord(" ")
        return data[:-1].tobytes().decode().split(" ")

    def pieces(self, most: int = SLICE_BYTES) -> Iterator[Words]:
        """The words in runs that span so many bytes at most, or one longer word; texts may be cut."""
        at = 0
        while at < len(self.starts):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + most, side="right")))
            end = self.ends[to - 1]
            yield Words(self.data[begin:end], np.unique(np.clip(self.offsets, begin, end)) - begin, self.starts[at:to] - begin,
                        self.ends[at:to] - begin, self.hashes[at:to], np.clip(self.first - at, 0, to - at))
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size - 1), modulo 2**64."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:size]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial of each word's bytes, from prefix sums over one piece of the text after another."""
    size = min(PIECE_BYTES, len(data))
    powers, back = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size + 1)
    out, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        first = int(starts[at])
        to = int(np.searchsorted(ends, first + size, side="right"))
        if to > at:
            piece = data[first:ends[to - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers[:len(piece)], out=sums[1:])
            begin = starts[at:to] - first
            out[at:to] = (sums[ends[at:to] - first] - sums[begin]) * back[begin]
        else:  # a word longer than a piece
            to = at + 1
            for i in range(first, int(ends[at]), size):
                piece = data[i:min(i + size, int(ends[at]))].astype(np.uint64) + np.uint64(1)
                out[at:to] += (piece * powers[:len(piece)]).sum(keepdims=True) * np.uint64(pow(_BASE, i - first, 1 << 64))
        at = to
    return out


def find_words(texts: pa.Array, separators: np.ndarray, lower: bool = True) -> Words:
    """The words of each text; null has none.  lower: fold A-Z before hashing."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.zeros(1, np.int64)
    if len(texts):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    at, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[at], stops[last] = inside[at], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1

    hashes = mix(_hashes(data, starts, ends) + (ends - starts).astype(np.uint64))
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of so many words, by the number of its first word."""
    out = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        out = out * _STEP + hashes[i:i + len(out)]
    return mix(out)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about so many bytes, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)

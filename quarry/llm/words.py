"""Word hashes of whole Arrow text columns, computed with numpy on the UTF-8 bytes.

A word is a run of bytes other than ASCII white space (0x20 and 0x09 to 0x0D). Equal words
have equal 64-bit hashes wherever they stand, so n-grams, shingles and windows are compared
as integers and no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Text handled at once; a longer document is a slice of its own.
SLICE_BYTES = 1_000_000
# Bytes hashed at once, which bounds the temporary arrays for a document of any length.
PIECE_BYTES = 250_000
# The lowest bytes of a step between sorted hashes are random and do not compress.
NOISE = 4

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2^64, and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive documents: ``first[i]:first[i + 1]`` are those of document i."""

    data: np.ndarray  # UTF-8 bytes of all documents
    offsets: np.ndarray  # byte range of each document
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and document offsets of a string column; a null counts as an empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of set bytes within a document, and each document's first run."""
    cut = np.zeros(len(member) + 1, bool)
    cut[offsets] = True
    before = np.empty(len(member), bool)
    before[:1] = False
    before[1:] = member[:-1]
    start = np.flatnonzero(member & (~before | cut[:-1]))
    after = np.empty(len(member), bool)
    after[-1:] = False
    after[:-1] = member[1:]
    end = np.flatnonzero(member & (~after | cut[1:])) + 1
    return start, end, np.searchsorted(start, offsets)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, low + PIECE_BYTES, "right")))
        size = int(end[to - 1]) - low
        power, inverse = _powers(1 << max(18, size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_codes()[data[low : low + size]] * power[:size], out=sums[1:])
        a, b = start[at:to] - low, end[at:to] - low
        out[at:to] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        at = to
    return out


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """The hashed words of every text, with A to Z lower-cased first if ``lower``."""
    data, offsets = text_bytes(texts)
    data = LOWER[data] if lower else data
    start, end, first = runs(~_SPACE[data], offsets)
    return Words(data, offsets, start, end, first, hash_ranges(data, start, end))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words that start at each position; shorter than ``hashes`` by n - 1."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for i in range(n):
        out = out * _STEP + hashes[i : i + size]
    return mix(out)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each document's distinct n-word shingles as a sorted array.

    A document of fewer words has its whole sequence as its only shingle; one without words has none.
    """
    grams = ngrams(words.hashes, n)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            found = np.sort(grams[a : b - n + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            out.append(ngrams(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices start[0], start[0]+1, ... of every range, one range after the other."""
    total = np.cumsum(size)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - (total - size), size)


def list_array(values: np.ndarray, row: np.ndarray, n_rows: int, kind: pa.DataType) -> pa.ListArray:
    """A list column from values with their row numbers, which ascend."""
    offsets = np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def packed(values: np.ndarray, noise: int = 0) -> bytes:
    """Whole numbers as all their lowest bytes, then all second ones and so on, compressed but for the first ``noise`` bytes of each."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    return np.int64(len(values)).tobytes() + planes[:noise].tobytes() + pa.compress(planes[noise:].tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, noise: int = 0) -> np.ndarray:
    n, at = int(np.frombuffer(data, np.int64, 1)[0]), 8
    planes = data[at : at + noise * n] + pa.decompress(data[at + noise * n :], (8 - noise) * n, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, n).T.copy().view(np.int64).ravel()

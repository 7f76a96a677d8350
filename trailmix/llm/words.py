"""Words of whole texts as 64-bit hashes, computed with numpy per Arrow batch.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return (or other than ASCII punctuation too), with A-Z lower-cased. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds memory
#: (a longer text makes a slice of its own).
SLICE_BYTES = 1 << 20

#: Bytes between words: white space, or every ASCII character but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit load.
_FIRST = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data or b"", np.uint8), at


def word_slices(texts: pa.Array, gaps: np.ndarray = SPACE, first_bytes: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, end row, word hashes, offsets of each row's words, byte
    position of each word in its text)`` for consecutive slices of the rows.
    With ``first_bytes``, words that begin alike have the same hash."""
    if not len(texts):
        return
    data, at = _buffers(texts)
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        buf = np.frombuffer(data[at[row] : at[end]].tobytes().lower() + bytes(8), np.uint8)
        bounds = at[row : end + 1] - at[row]
        gap = gaps[buf[:-7]]
        gap[-1] = True
        first, last = ~gap, ~gap
        first[1:] &= gap[:-1]
        last[:-1] &= gap[1:]
        touching = bounds[(bounds > 0) & (bounds < len(buf) - 8)]
        touching = touching[~gap[touching] & ~gap[touching - 1]]  # a text may end where the next begins
        first[touching] = True
        last[touching - 1] = True
        starts = np.flatnonzero(first)
        sizes = np.flatnonzero(last) + 1 - starts
        hashes = _hash(buf, starts, np.minimum(sizes, first_bytes) if first_bytes else sizes)
        own = np.searchsorted(starts, bounds)
        yield row, end, hashes, own, starts - np.repeat(bounds[:-1], np.diff(own))
        row = end


def _hash(buf: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each word, eight at a time; ``buf`` has 8 bytes more."""
    loads = np.ndarray((len(buf) - 7,), "<u8", buf, strides=(1,))
    out = mix((loads[starts] & _FIRST[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * _STEP)
    left = np.flatnonzero(sizes > 8)
    done = 8
    while len(left):
        out[left] = mix(out[left] * _STEP + (loads[starts[left] + done] & _FIRST[np.minimum(sizes[left] - done, 8)]))
        done += 8
        left = left[sizes[left] > done]
    return out


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _STEP + hashes[k : k + n]
    return mix(out)


def shingle_sets(hashes: np.ndarray, own: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, ascending; a text of fewer words has its
    whole sequence as the only one, a text without words none."""
    runs = shingles(hashes, size)
    for a, b in zip(own[:-1].tolist(), own[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield mix(shingles(hashes[a:b], b - a) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)

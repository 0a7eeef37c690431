"""Word shingles and SetSketch registers, vectorised with numpy.

A SetSketch describes a set by ``m`` registers. Every element draws, for each
register, an exponentially distributed number from its own hash; a register
keeps the smallest number of all elements on a logarithmic scale, truncated to
16 bits. Registers of a union are the maxima of the registers, and two sets agree
in a register with a probability close to their Jaccard similarity.

The numbers of one element are produced in ascending order (a Poisson process
whose points fall on random registers), so an element stops as soon as its next
number cannot lower any register of its document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 1.001          # ratio between neighbouring register values
RATE = 20.0           # rate of the exponential numbers
TOP = 2 ** 16 - 1     # largest register value
SLICE_BYTES = 4_000_000  # text hashed at once; bounds the temporary arrays

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _letter_values() -> np.ndarray:
    """A random number for each byte; A-Z as a-z, white space 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


_LETTERS = _letter_values()
_IS_SPACE = np.isin(np.arange(256), _SPACES)


def _slices(offsets: np.ndarray):
    """Consecutive (first, last) documents holding about SLICE_BYTES each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last
        first = last


def shingle_sets(texts: pa.Array, words_each: int):
    """Yield, for slices of ``texts``, the distinct shingle hashes of its documents as a flat
    array, and the bounds of each document in it.

    A text with fewer words than a shingle has one shingle, the whole sequence; a text without
    words (or NULL) has none."""
    for _, data, ends in text_slices(texts):
        yield _distinct_shingles(data, ends, words_each)


def text_slices(texts: pa.Array):
    """Yield (number of the first text, bytes, ends) for slices of ``texts``; ``ends`` begins with 0, NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    for first, last in _slices(offsets):
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def _distinct_shingles(data: np.ndarray, ends: np.ndarray, words_each: int):
    hashes, word_ends = word_hashes(data, ends)
    sets = []
    for a, b in zip(word_ends[:-1], word_ends[1:]):
        size = min(words_each, b - a)
        if not size:
            sets.append(hashes[:0])
            continue
        joined = np.full(b - a - size + 1, np.uint64(size), np.uint64)
        for k in range(size):
            joined = mix(joined + hashes[a + k:b - size + 1 + k] + _GOLDEN)
        sets.append(np.unique(joined))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def word_hashes(data: np.ndarray, ends: np.ndarray):
    """A hash for each word, and how many words lie before each document's end."""
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    word_ends = np.searchsorted(starts, ends)
    if not len(starts):
        return np.zeros(0, np.uint64), word_ends
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    weights = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64) * _MIX_2) | np.uint64(1)
    return mix(np.add.reduceat(_LETTERS[data[starts[0]:]] * weights[place], starts - starts[0])), word_ends


def registers(elements: np.ndarray, bounds: np.ndarray, m: int) -> np.ndarray:
    """The registers of each document: an array of shape (documents, m); 0 for empty sets."""
    n_docs = len(bounds) - 1
    least = np.full(n_docs * m, np.inf)
    doc = np.repeat(np.arange(n_docs), np.diff(bounds))
    state, reached = elements.copy(), np.zeros(len(elements))
    while len(state):
        state = mix(state + _GOLDEN)
        reached = reached - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        register = (mix(state ^ _MIX_1) % np.uint64(m)).astype(np.int64)
        np.minimum.at(least, doc * m + register, reached)
        going = reached < least.reshape(n_docs, m).max(axis=1)[doc]
        state, reached, doc = state[going], reached[going], doc[going]
    with np.errstate(divide="ignore"):
        values = np.floor(1 - np.log(least / (m * RATE)) / np.log(BASE))
    return np.clip(values, 0, TOP).astype(np.uint16).reshape(n_docs, m)


def band_keys(values: np.ndarray, rows_each: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows_each`` neighbouring registers."""
    bands = values.astype(np.uint64).reshape(len(values), -1, rows_each)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(rows_each):
        keys = mix(keys * _GOLDEN + bands[:, :, k] + np.uint64(1))
    return keys


def joint_estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, given their registers and sizes.

    The three counts of registers in which the first, the second or neither set is ahead have
    probabilities that depend only on the similarity; their likelihood is concave in it."""
    ahead, behind = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - ahead - behind
    u = size_a / (size_a + size_b)
    v = 1 - u

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j):
        p, q = chance(u - v * j), chance(v - u * j)
        return ahead * np.log(p) + behind * np.log(q) + same * np.log(np.clip(1 - p - q, 1e-12, 1))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(40):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        up = likelihood(left) < likelihood(right)
        low, high = np.where(up, left, low), np.where(up, high, right)
    return (low + high) / 2

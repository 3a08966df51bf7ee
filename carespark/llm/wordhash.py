"""Hashes of words and word windows over whole columns of text, without a loop per word."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
WORD = 1 << 64
#: Bytes hashed at a time; bounds the memory for long columns.
CHUNK = 1 << 20


class Words(NamedTuple):
    """Words of a text column, split at ASCII white space."""

    data: np.ndarray    # the texts' UTF-8 bytes, end to end
    texts: np.ndarray   # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray    # where each word ends in data
    first: np.ndarray   # each text's first word, and the number of words


def split(column: pa.Array, inside: np.ndarray | None = None) -> Words:
    """The words of a string column; null texts have none.

    ``inside`` says of every byte whether it is part of words, instead of all
    but white space.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    blank = (data == 32) | ((data >= 9) & (data <= 13)) if inside is None else ~inside[data]
    begins, closes = ~blank, ~blank
    begins[1:] &= blank[:-1]
    closes[:-1] &= blank[1:]
    heads, tails = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    begins[heads] = ~blank[heads]
    closes[tails] = ~blank[tails]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def number_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, as a binary column, and each word's place among them."""
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    packed = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [
        None, pa.py_buffer(packed), pa.py_buffer(words.data[np.cumsum(edges[:-1], dtype=np.int8) > 0])]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``values`` over all 64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(lambda i, j: _symbols()[words.data[i:j]], words.starts, words.ends)


def span_hashes(symbols: Callable[[int, int], np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a long row of symbols, given in order.

    It is a polynomial in the values that ``symbols(i, j)`` gives for places
    ``i`` to ``j``, taken from prefix sums.
    """
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        size = max(CHUNK, 1 << (high - low - 1).bit_length())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(symbols(low, high) * _powers(BASE, size)[:high - low], out=sums[1:])
        out[i:j] = ((sums[ends[i:j] - low] - sums[starts[i:j] - low])
                    * _powers(pow(BASE, -1, WORD), size)[starts[i:j] - low])
        i = j
    return mix(out)


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` values, built from runs of doubled length."""
    count = len(values) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, part, size = np.zeros(count, np.uint64), 0, values, 1
    while True:
        if width & size:
            total += part[done:done + count] * np.uint64(pow(BASE, done, WORD))
            done += size
        if done == width:
            return mix(total)
        part = part[:-size] + part[size:] * np.uint64(pow(BASE, size, WORD))
        size *= 2

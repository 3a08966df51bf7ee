"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a dictionary compressor would: each phrase is the longest
one seen so far plus one more character.  Texts that compress well together
share phrases, so the overlap of their phrase sets stands for a compression
distance, and minimum hashes estimate it from fixed-size fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from carespark.llm import wordhash

BINS = 128
#: Characters whose phrases are hashed at a time.
CHUNK = 1 << 19


def phrase_ends(text: str) -> list[int]:
    """Where each dictionary phrase of ``text`` ends.

    The dictionary holds every prefix of its phrases, so the longest known
    phrase can be found from the length of the previous one, up or down.
    """
    known: set[str] = set()
    ends, at, size, stop = [], 0, 1, len(text)
    while at < stop:
        if text[at:at + size] in known:
            size += 1
            while text[at:at + size] in known and at + size < stop:
                size += 1
        else:
            while size > 1 and text[at:at + size - 1] not in known:
                size -= 1
        known.add(text[at:at + size])
        at += size
        ends.append(at)
    if ends:
        ends[-1] = stop
    return ends


def _signatures(texts: list[str]) -> np.ndarray:
    """A row of ``BINS`` bytes for each text: the smallest phrase hash of each bin, 0 if none."""
    ends = [np.array(phrase_ends(t), np.int64) for t in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    offsets = np.cumsum(sizes) - sizes
    stops = np.concatenate([e + o for e, o in zip(ends, offsets)])
    lowest = np.full(len(texts) * BINS, 1 << 63, np.uint64)
    if len(stops):
        starts = np.concatenate([[0], stops[:-1]])
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        hashes = wordhash.span_hashes(lambda i, j: wordhash.mix(codes[i:j] + np.uint64(1)), starts, stops)
        rows = np.repeat(np.arange(len(texts)), [len(e) for e in ends])
        np.minimum.at(lowest, rows * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes >> np.uint64(8))
    marks = (wordhash.mix(lowest) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    marks[lowest == 1 << 63] = 0
    return marks.reshape(-1, BINS)


@F.pandas_udf(StringType())
def phrase_fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text in hexadecimal digits; null counts as empty.

    Equal texts have equal fingerprints.  The whole text is parsed.
    """
    texts = texts.fillna("").tolist()
    out, start, size = [], 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHUNK or i == len(texts):
            out += [row.tobytes().hex() for row in _signatures(texts[start:i])]
            start, size = i, 0
    return pd.Series(out, dtype="object")


@F.pandas_udf(DoubleType())
def phrase_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated overlap of two fingerprints' phrase sets, 0 to 1.

    It is the share of equal bins among those that either fills, less what
    chance alone makes equal.  Two empty texts are alike; null if either
    fingerprint is null.
    """
    known = left.notna() & right.notna()
    a, b = (np.frombuffer(bytes.fromhex("".join(x[known])), np.uint8).reshape(-1, BINS) for x in (left, right))
    filled = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    share = np.where(filled > 0, same / np.maximum(filled, 1), 1.0)
    out = pd.Series(np.nan, index=left.index, dtype="float64")
    out[known] = np.clip((share - 1 / 255) / (1 - 1 / 255), 0, 1)
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column in a new one; ``columns`` maps text to new name."""
    return docs.withColumns({name: phrase_fingerprint(F.col(text)) for text, name in columns.items()})

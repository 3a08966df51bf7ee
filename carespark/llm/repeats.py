"""Removing passages that repeat word for word anywhere in a corpus.

A passage counts as repeated from ``width`` words on.  Every document is cut
into blocks of half that length, and any passage of ``width`` words holds one
whole block.  The blocks are the index: a block that starts anywhere else, at
any word, may lie in a repeated passage.  Only windows around such blocks are
then compared in full, and overlapping repeated windows form the maximal
repeats.

Documents are hashed into groups that are shuffled once and read three times.
Groups and hash ranges exchange packed arrays: a group asks about each
distinct hash once and tells of at most two occurrences, so a passage that
fills a third of the corpus costs its hash range one entry per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm import wordhash
from carespark.llm.memory import release_memory

WIDTH = 35
#: Bytes of text in a group of documents, on average; a task holds one group and its hashes in memory.
GROUP = 4 << 20
ASKED = "range bigint, grp bigint, asked binary, places binary, also binary"
ANSWERED = "grp bigint, places binary"


def _bits(parts: int) -> int:
    """Bits that number at least ``parts`` hash ranges."""
    return max(1, (parts - 1).bit_length())


def _cells(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary cell per stretch of ``values`` between ``cuts``."""
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * values.itemsize).astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The first 32 bits of ``hashes`` beyond the ``bits`` that number its range."""
    return hashes >> np.uint64(32 - bits)


def _ask(group: int, hashes: np.ndarray, places: np.ndarray, asking: np.ndarray,
         bits: int, short: bool) -> pa.Table:
    """Splits a group's hashes by range.

    Each distinct hash that is ``asking`` goes once, with one place; ``also``
    has the other occurrences, two at most in all.  ``short`` hashes keep 32
    bits beyond the range's own, enough where false hits are checked later;
    the one place then stands for all hashes that are equal when shortened.
    """
    cut = np.uint64(32 if short else 64 - bits)
    if short:
        hashes = _short(hashes, bits)
    asked, first = np.unique(hashes[asking], return_index=True)
    ordered = np.sort(hashes)
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    distinct, counts = ordered[heads], np.minimum(np.diff(np.append(heads, len(ordered))), 2)
    counts[np.searchsorted(distinct, asked)] -= 1
    also = np.repeat(distinct, counts)
    edges = np.arange(1 << bits, dtype=np.uint64) << cut
    cuts = [np.append(np.searchsorted(x, edges), len(x)) for x in (asked, also)]
    kind = np.uint32 if short else np.uint64
    packets = pa.table({
        "range": pa.array(np.arange(1 << bits)), "grp": pa.array(np.full(1 << bits, group)),
        "asked": _cells(asked.astype(kind), cuts[0]),
        "places": _cells(places[asking][first].astype(np.uint32), cuts[0]),
        "also": _cells(also.astype(kind), cuts[1])})
    return packets.filter(pa.array((np.diff(cuts[0]) > 0) | (np.diff(cuts[1]) > 0)))


def _answer(table: pa.Table, short: bool) -> pa.Table:
    """For one hash range: the places, by group, whose hash occurs twice or more."""
    kind = "<u4" if short else "<u8"
    asked = [np.frombuffer(x, kind) for x in table["asked"].to_pylist()]
    seen = np.sort(np.concatenate([*asked, _joined(table["also"], kind)]))
    again = seen[1:][seen[1:] == seen[:-1]]
    found = []
    for hashes, places in zip(asked, table["places"].to_pylist()):
        at = np.minimum(np.searchsorted(again, hashes), max(len(again) - 1, 0))
        hit = again[at] == hashes if len(again) else np.zeros(len(hashes), bool)
        found.append(np.frombuffer(places, "<u4")[hit].tobytes())
    return pa.table({"grp": table["grp"], "places": pa.array(found, pa.binary())}).filter(
        pa.array([bool(x) for x in found]))


class _Group:
    """The words of one group of documents, always in the same order."""

    def __init__(self, table: pa.Table, width: int) -> None:
        release_memory()  # of the group before
        self.table = table.take(pa.array(np.argsort(table["key"].to_numpy(), kind="stable")))
        self.width, self.block = width, (width + 1) // 2
        self.words = wordhash.split(self.table["text"].combine_chunks())
        self.hashes = wordhash.word_hashes(self.words)
        first = self.words.first
        sizes = np.diff(first)
        self.place = np.arange(len(self.hashes)) - np.repeat(first[:-1], sizes)
        self.room = np.repeat(sizes, sizes) - self.place

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of a block's length within one text, and where they start."""
        starts = np.flatnonzero(self.room >= self.block)
        return wordhash.windows(self.hashes, self.block)[starts], starts

    def candidates(self, places: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Full windows whose whole block has the short hash of one of those at ``places``."""
        if not len(places):
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        rolling = _short(wordhash.windows(self.hashes, self.block), bits)
        starts = np.flatnonzero(self.room >= self.width)
        inside = starts + (-self.place[starts]) % self.block
        starts = starts[np.isin(rolling[inside], rolling[places])]
        return wordhash.windows(self.hashes, self.width)[starts], starts


def remove_repeats(docs: DataFrame, text_col: str = "text", width: int = WIDTH,
                   groups: int | None = None) -> DataFrame:
    """``docs`` without the words of repeated passages, plus ``n_words`` and ``n_removed``.

    Words end at ASCII white space and count unchanged.  A word goes if any
    ``width`` words around it occur, in the same order, at another place of
    any text, the same one included; all copies go.  What stays keeps its own
    white space.  Texts of fewer words stay; null texts stay null and have no
    words; repeated rows are copies of each other.  Columns named like the
    two added ones are replaced.

    ``groups`` is the number of document groups, by default one for every
    ``GROUP`` bytes of text, so that a task needs the same memory whatever the
    size of the corpus.  There are an eighth as many hash ranges, rounded up
    to a power of two.  A group and a range exchange one packet, or none if
    the group has no hash there, so there are never more packets than words.
    """
    parts = groups or 1 + (docs.agg(F.sum(F.octet_length(f"`{text_col}`"))).first()[0] or 0) // GROUP
    bits = _bits(-(-parts // 8))
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    plain = docs.select(F.col(f"`{text_col}`").alias("text"),
                        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    hashed = plain.withColumn("key", F.xxhash64(*plain.columns))
    base = hashed.withColumn("grp", F.pmod("key", F.lit(parts)))

    def index(key: tuple, table: pa.Table) -> pa.Table:
        group = _Group(table, width)
        hashes, starts = group.blocks()
        return _ask(key[0].as_py(), hashes, starts, group.place[starts] % group.block == 0, bits, True)

    def extend(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        group = _Group(table, width)
        hashes, starts = group.candidates(_joined(hits["places"], "<u4"), bits)
        return _ask(key[0].as_py(), hashes, starts, np.ones(len(starts), bool), bits, False)

    def remove(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        group = _Group(table, width)
        words, count = group.words, len(group.hashes)
        places = _joined(hits["places"], "<u4")
        starts = np.zeros(count + 1, np.int64)
        if len(places):
            full = wordhash.windows(group.hashes, width)
            inside = np.flatnonzero(group.room >= width)
            starts[inside[np.isin(full[inside], full[places])] + 1] = 1
        starts = np.cumsum(starts)
        gone = starts[1:] > starts[np.maximum(np.arange(1, count + 1) - width, 0)]
        stop = np.append(words.starts[1:], len(words.data))
        last = words.first[1:][np.diff(words.first) > 0] - 1
        stop[last] = words.texts[1:][np.diff(words.first) > 0]
        edges = np.zeros(len(words.data) + 1, np.int8)
        edges[words.starts[gone]] += 1
        edges[stop[gone]] -= 1
        keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
        at = np.concatenate([[0], np.cumsum(keep)])[words.texts]
        text = pa.Array.from_buffers(pa.large_string(), len(table), [
            None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(words.data[keep])]).cast(pa.string())
        removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
        null = group.table["text"].combine_chunks().is_null()
        return pa.table({
            "text": pa.compute.if_else(null, pa.scalar(None, pa.string()), text),
            **{f"c{i}": group.table[f"c{i}"] for i in range(len(others))},
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64())})

    def answers(asked: DataFrame, short: bool) -> DataFrame:
        return asked.groupBy("range").applyInArrow(lambda table: _answer(table, short), ANSWERED)

    blocks = answers(base.groupBy("grp").applyInArrow(index, ASKED), True)
    full = answers(base.groupBy("grp").cogroup(blocks.groupBy("grp")).applyInArrow(extend, ASKED), False)
    schema = plain.select("text", *[f"c{i}" for i in range(len(others))]).schema
    schema = schema.add("n_words", "long").add("n_removed", "long")
    done = base.groupBy("grp").cogroup(full.groupBy("grp")).applyInArrow(remove, schema)
    named = {text_col: "text"} | {c: f"c{i}" for i, c in enumerate(others)}
    return done.select(*[F.col(named[c]).alias(c) for c in docs.columns if c in named], "n_words", "n_removed")

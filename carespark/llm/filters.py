"""How quality filters interact: what each removes at every place in every order.

Each text is read once, as bytes, by a finite-state transducer whose tables
say what a byte adds to the counts and where words begin and end.  Which
filters a document fails does not depend on their order, so documents are
then only counted by the set of filters they fail, and all orders are worked
out from those few numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Filters by letter; a document fails A to D by its own text, E as a copy.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT = 65   # percent of all words
MOST_CAPITALS = 5     # percent of all code points
SYMBOLS = b"#$%&*|"
#: What a byte does, as bits of the transducer's output.
BEGIN, END, CAPITAL, SYMBOL, WITHIN = 1, 2, 4, 8, 16
#: Bytes of text read at a time, or one longer text.
PORTION = 4 << 20


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and the output for each state and byte.

    State 1 is within a word, state 0 between words.  The next state depends
    on the byte alone, so the states of a whole text come from one lookup.
    """
    byte = np.arange(256)
    state = (~((byte == 32) | ((byte >= 9) & (byte <= 13)))).astype(np.uint8)
    own = (CAPITAL * ((byte >= 65) & (byte <= 90)) + SYMBOL * np.isin(byte, list(SYMBOLS))
           + WITHIN * (byte >> 6 == 2))  # later bytes of a code point
    return state, np.stack([own + BEGIN * state, own + END * (1 - state)]).astype(np.uint8)


STATE, OUTPUT = _tables()


class TextCounts(NamedTuple):
    words: np.ndarray
    distinct: np.ndarray
    capitals: np.ndarray
    points: np.ndarray
    symbols: np.ndarray
    digests: list[bytes]


def count_texts(column: pa.Array) -> TextCounts:
    """Words, distinct words, ASCII capitals, code points and symbols of each text, and its digest.

    Null texts count as empty ones.  Distinct words are kept in a hash table
    per text, which compares whole words when their hashes are equal.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    after = STATE[data]
    before = np.empty_like(after)
    before[1:] = after[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = 0
    out = OUTPUT[before, data]

    def places(bit: int) -> tuple[np.ndarray, np.ndarray]:
        found = np.flatnonzero(out & bit)
        return found, np.searchsorted(found, offsets)

    starts, first = places(BEGIN)
    # A word also ends where its text does; the next text's first byte does not report it.
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends = np.sort(np.concatenate([places(END)[0], last[after[last] == 1] + 1]))
    raw, distinct = data.tobytes(), np.zeros(len(column), np.int64)
    begins, closes, edges = starts.tolist(), ends.tolist(), offsets.tolist()
    for row, (i, j) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        distinct[row] = len({raw[a:b] for a, b in zip(begins[i:j], closes[i:j])})
    return TextCounts(
        np.diff(first), distinct, np.diff(places(CAPITAL)[1]), np.diff(offsets) - np.diff(places(WITHIN)[1]),
        np.diff(places(SYMBOL)[1]), [blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(edges, edges[1:])])


def portions(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``PORTION`` bytes of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PORTION
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for i, j in zip(cuts, cuts[1:]):
        if j > i:
            yield batch.slice(i, j - i)


def failed_filters(docs: DataFrame) -> DataFrame:
    """For rows of id, part and text: id, part, ``digest`` of the text and ``fails``, a bit per filter A to D."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(batch):
                n = count_texts(rows["text"])
                fails = ((n.words < LEAST_WORDS) + 2 * (100 * n.distinct < LEAST_DISTINCT * n.words)
                         + 4 * (100 * n.capitals > MOST_CAPITALS * n.points) + 8 * (n.symbols > 0))
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], rows["part"], pa.array(n.digests, pa.binary()), pa.array(fails, pa.int32())],
                    ["id", "part", "digest", "fails"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "part", "text").mapInArrow(read, f"id {kind}, part string, digest binary, fails int")


def _effects() -> dict[str, np.ndarray]:
    """For every order and step, which of the 32 sets of failed filters count towards each column."""
    fails = np.arange(1 << len(FILTERS))
    rows = {name: [] for name in ("kept", "removed", "redundant", "unique_fails")}
    for order in permutations(range(len(FILTERS))):
        earlier = 0
        for at in order:
            hit, gone = (fails >> at & 1) == 1, (fails & earlier) > 0
            earlier |= 1 << at
            rows["kept"].append((fails & earlier) == 0)
            rows["removed"].append(hit & ~gone)
            rows["redundant"].append(hit & gone)
            rows["unique_fails"].append(fails == 1 << at)
    return {name: np.array(found, np.int64) for name, found in rows.items()}


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order and step from rows of part and three arrays of 32 counts."""
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        effects = _effects()
        orders = ["".join(x) for x in permutations(FILTERS)]
        steps = len(FILTERS)
        at = np.array([FILTERS.index(x) for order in orders for x in order])
        for batch in batches:
            for part, docs, good, toxic in zip(*(batch[c].to_pylist() for c in ("part", "docs", "good", "toxic"))):
                found = {name: effect @ np.array(docs) for name, effect in effects.items()}
                found["good_lost"] = effects["removed"] @ np.array(good)
                found["toxic_lost"] = effects["removed"] @ np.array(toxic)
                found["shapley"] = np.bincount(at, found["removed"], steps).astype(np.int64)[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(at)), pa.array(np.repeat(orders, steps).tolist()),
                     pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))),
                     *[pa.array(found[name]) for name in names]], ["part", "filter_order", "step", *names])

    return counts.mapInArrow(work_out, "part string, filter_order string, step int, "
                             + ", ".join(f"{name} bigint" for name in names))


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "source") -> DataFrame:
    """What five filters remove from each part of a corpus, at every step of all 120 orders.

    A document fails A with fewer than 50 words, B if under 65 % of its words
    are distinct, C if over 5 % of its code points are ASCII capitals, D if it
    holds any of ``#$%&*|``, and E if a smaller id anywhere has the same text.
    Words end at ASCII white space.  Each row counts the documents kept after
    its step, removed there, failing the step's filter though gone before,
    and failing no other; removed ones that ``labels`` calls good or toxic;
    and the filter's removals summed over all orders.

    Null texts count as empty, null parts as the part ``''``, and a null id as
    larger than any other.  Of rows that repeat an id and its text in one
    part, one is no copy.  Several labels of one id count if any of them does.
    A corpus without rows gives no rows; other columns are ignored.

    Copies are first counted within each task, so a text that fills a third
    of the corpus sends one row per task and part.
    """
    rows = failed_filters(docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
        F.col(f"`{text_col}`").alias("text")))
    marks = labels.where("quality = 1 OR toxic = 1").groupBy(F.col(f"`{id_col}`").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    known = rows.join(marks, "id", "left").withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    alike = known.groupBy("digest", "part", "fails", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    # Rows of one text are by now at most a few per part.
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())) == 1
    copies = alike.withColumn("originals", F.when(first, 1).otherwise(0))
    split = copies.select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", F.col("originals").cast("bigint").alias("n")),
        F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))).alias("x"))
    sums = lambda kind, m: F.coalesce(F.sum(F.when((F.col("x.fails") == m) & kind, F.col("x.n"))), F.lit(0))
    tallied = split.groupBy("part").agg(*[
        F.array(*[sums(kind, m) for m in range(1 << len(FILTERS))]).alias(name)
        for name, kind in (("docs", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))])
    return audit_orders(tallied)

"""Phrases that belong together: words that follow each other far more often than by chance.

Every prefix keys a *stripe*, a counter of the words that follow it.  The
empty prefix comes first, and its stripe counts all words; each later pass
over the texts extends the phrases that occurred often enough by one word.
Tasks build stripes for their own texts and Spark adds them up entry by
entry.  The merged stripes hold all that scoring needs: each entry is the
count of a phrase, which is also the total of that phrase as a prefix, and
the largest entry under a phrase tells whether a longer one replaces it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm import wordhash
from carespark.llm.filters import portions
from carespark.session import fresh_work_dir

LEAST = 100
LONGEST = 5
#: Phrases reported for each language.
TOP = 2000
#: Bits that remember which phrases are frequent: 8 MB, whatever the corpus holds.
MARKS = 1 << 26
#: Bits in one value of Spark's bitmap functions.
BITMAP = 8 * 4096
#: Parts of the stripe of all words, and of those of common prefixes, so that no task gets all of one.
ALL_SLICES, COMMON_SLICES = 4096, 64
#: A prefix is common if it makes up more than one in so many words.
COMMON = 1000
#: What a byte is: part of a word, a blank between words, or the end of a piece.
WORD, BLANK, STOP = 0, 1, 2


def _tables() -> tuple[np.ndarray, np.ndarray]:
    kind = np.full(256, WORD, np.uint8)
    kind[list(b" \t")] = BLANK
    kind[list(b".,;:!?\n\v\f\r")] = STOP
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return kind, lower


KIND, LOWER = _tables()


class Text(NamedTuple):
    """The words of many texts in a row, as numbers of distinct words."""

    words: pa.Array     # distinct words
    ids: np.ndarray     # each word's place among them
    room: np.ndarray    # words from each one to the end of its piece, itself included
    langs: pa.Array     # distinct languages
    lang: np.ndarray    # each word's language
    hashes: np.ndarray  # each word's hash, different in every language


def _hashes(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.empty(0, np.uint64)
    data = values.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    return wordhash.word_hashes(wordhash.Words(
        np.frombuffer(data.buffers()[2] or b"", np.uint8), offsets, offsets[:-1], offsets[1:], offsets))


def read_words(texts: pa.Array, langs: pa.Array) -> Text:
    """Splits lower-cased texts into pieces and words; null texts have none."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = LOWER[np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    kind = KIND[data]
    inside = kind == WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    # Words without the bytes between them, end to end, are a column of their own.
    packed = np.append(np.concatenate([[0], np.cumsum(inside)])[starts], np.count_nonzero(inside))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(packed.astype(np.int64)), pa.py_buffer(data[inside])]).dictionary_encode()
    stops = kind == STOP
    stops[heads] = True  # a text also begins a piece; a stop there changes nothing
    piece = np.cumsum(stops)[starts] if len(starts) else starts
    last = np.flatnonzero(np.diff(piece, append=-1))
    room = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts)) + 1
    code = pc.fill_null(langs, "und").dictionary_encode()
    lang = np.repeat(code.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets)))
    ids = words.indices.to_numpy().astype(np.int64)
    distinct = words.dictionary
    with np.errstate(over="ignore"):
        hashes = _hashes(distinct)[ids] + wordhash.mix(_hashes(code.dictionary))[lang]
    return Text(distinct, ids, room, code.dictionary, lang.astype(np.int64), hashes)


def _marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    at = (keys % np.uint64(MARKS)).astype(np.int64)
    return (marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _joined(text: Text, at: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that start at ``at``."""
    if not size:
        return pa.array([""] * len(at), pa.string())
    parts = [text.words.take(pa.array(text.ids[at + j])).cast(pa.large_string()) for j in range(size)]
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())


def build_stripes(text: Text, size: int, marks: np.ndarray | None, common: np.ndarray | None) -> pa.RecordBatch:
    """The stripes of all prefixes of ``size`` words: language, prefix, slice, next words and their counts.

    A phrase can only be frequent if all of it but its last word is, and all
    but its first.  ``marks`` has the bits of those; bits may coincide, which
    lets a rare phrase pass and changes no count.  ``common`` has those of
    the prefixes whose stripes are cut in slices.  The empty prefix also
    counts all words, under an empty next word.
    """
    starts = np.arange(len(text.ids))
    if size:
        starts = np.flatnonzero(text.room > size)
        known = _marked(wordhash.windows(text.hashes, size), marks)
        starts = starts[known[starts] & known[starts + 1]]
    group, _ = pd.factorize(text.lang[starts])
    for j in range(size):
        group, _ = pd.factorize(group * len(text.words) + text.ids[starts + j])
    entry, _ = pd.factorize(group * len(text.words) + text.ids[starts + size])
    counts = np.bincount(entry)
    first = np.empty(len(counts), np.int64)
    first[entry[::-1]] = np.arange(len(starts))[::-1]
    at, group = starts[first], group[first]
    slices = np.full(len(at), ALL_SLICES, np.uint64)
    if size:
        slices = np.where(_marked(wordhash.windows(text.hashes, size)[at], common), np.uint64(COMMON_SLICES), np.uint64(1))
    part = (_hashes(text.words)[text.ids[at + size]] % slices).astype(np.int64)
    order = np.lexsort((part, group))
    at, group, part, counts = at[order], group[order], part[order], counts[order]
    heads = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    cuts = pa.array(np.append(heads, len(at)), pa.int32())
    stripes = [text.langs.take(pa.array(text.lang[at[heads]])), _joined(text, at[heads], size),
               pa.array(part[heads], pa.int32()),
               pc.binary_join(pa.ListArray.from_arrays(
                   cuts, text.words.take(pa.array(text.ids[at + size])).cast(pa.string())), " "),
               pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int32()))]
    if not size:
        totals = np.bincount(text.lang, minlength=len(text.langs))
        more = [text.langs, pa.array([""] * len(totals)), pa.array([0] * len(totals), pa.int32()),
                pa.array([""] * len(totals)), pa.array([[int(x)] for x in totals], pa.list_(pa.int32()))]
        stripes = [pa.concat_arrays([a, b]) for a, b in zip(stripes, more)]
    return pa.RecordBatch.from_arrays(stripes, ["lang", "prefix", "slice", "next", "counts"])


def merged_stripes(docs: DataFrame, size: int, *bits: np.ndarray) -> DataFrame:
    """The entries of all tasks' stripes added up: language, prefix, next word and ``a``, the phrase's count."""
    shared = docs.sparkSession.sparkContext.broadcast(bits or (None, None))  # twice MARKS bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(batch):
                yield build_stripes(read_words(rows["text"], rows["lang"]), size, *shared.value)

    stripes = docs.mapInArrow(build, "lang string, prefix string, slice int, next string, counts array<int>")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (stripes.repartition(parts, "lang", "prefix", "slice")
            .select("lang", "prefix", "slice", F.explode(F.arrays_zip(F.split("next", " ").alias("next"), "counts")).alias("e"))
            .groupBy("lang", "prefix", "slice", F.col("e.next").alias("next")).agg(F.sum("e.counts").alias("a")))


def mark_phrases(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit for every phrase of ``size`` words: ``MARKS`` of them, whatever the number of phrases."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                text = read_words(batch["phrase"], batch["lang"])
                keys = wordhash.windows(text.hashes, size)[::size] % np.uint64(MARKS)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64))], ["at"])

    found = (phrases.select("lang", "phrase").mapInArrow(places, "at bigint")
             .groupBy(F.expr(f"at div {BITMAP}").alias("block"))
             .agg(F.bitmap_construct_agg(F.col("at") % BITMAP).alias("bits")))
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in found.toLocalIterator():  # at most MARKS / BITMAP rows
        marks[row.block * BITMAP // 8:(row.block + 1) * BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
    return marks


def _extended(found: DataFrame, shorter: DataFrame) -> DataFrame:
    """Adds to each phrase the counts of all its beginnings (``lefts``) and of all its ends (``rights``)."""
    parent = shorter.select("lang", F.col("phrase").alias("prefix"), F.concat("lefts", F.array("a")).alias("lefts"))
    suffix = shorter.select("lang", F.col("phrase").alias("suffix"), F.concat(F.array("a"), "rights").alias("rights"))
    return (found.select("lang", "prefix", F.concat_ws(" ", "prefix", "next").alias("phrase"), "a")
            .withColumn("suffix", F.expr("substr(phrase, instr(phrase, ' ') + 1)"))
            .join(parent, ["lang", "prefix"]).join(suffix, ["lang", "suffix"]))


def _scored(candidates: DataFrame) -> DataFrame:
    """Adds ``l``, ``r`` and ``score`` of the lowest-scoring cut; decimals keep the products exact."""
    cuts = """array_min(transform(lefts, (l, i) -> struct(
        cast(1000 * cast(a as decimal(19,0)) * n as decimal(38,0))
            div (cast(l as decimal(19,0)) * cast(rights[i] as decimal(19,0))) as score,
        i as k, l as l, rights[i] as r)))"""
    return candidates.withColumn("cut", F.expr(cuts)).select("*", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words, with rank, counts and score.

    Texts are split at ``.,;:!?`` and line ends, and words at spaces and tabs;
    ASCII letters are lower-cased.  A phrase that occurs ``a`` times, at least
    ``least``, is cut in two where ``floor(1000 * a * n / (l * r))`` is lowest:
    ``n`` counts the language's words, ``l`` and ``r`` the two parts.  Phrases
    that never occur outside one longer phrase are left out.  Ties go to
    the more frequent phrase, then to the first in byte order.

    Null texts have no words, null languages count as ``und``, repeated rows
    count each, and a corpus without frequent phrases gives no rows.

    One pass over the texts is made for each phrase length.  Frequent phrases
    are written to the shared folder after each, and reach the next pass as
    bitmaps of fixed size.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang"))
    folder, levels, bits = fresh_work_dir(spark, "phrases"), [], []
    for size in range(longest):
        found = merged_stripes(rows, size, *bits).where(F.col("a") >= least)
        if size:
            found = _extended(found, levels[-1])
        else:
            none = F.array().cast("array<bigint>")
            found = found.select("lang", "prefix", F.col("next").alias("phrase"), "a", F.lit("").alias("suffix"),
                                 none.alias("lefts"), none.alias("rights"))
        found.write.parquet(f"{folder}/{size + 1}")
        levels.append(spark.read.parquet(f"{folder}/{size + 1}"))
        if not size:
            totals = levels[0].where("phrase = ''").select("lang", F.col("a").alias("n"))
            levels[0] = levels[0].where("phrase != ''")
            many = (totals.agg(F.sum("n")).first()[0] or 0) // COMMON
        if size + 1 < longest:
            bits = [mark_phrases(levels[-1].where(F.col("a") > a), size + 1) for a in (0, many)]
    phrases = reduce(DataFrame.unionByName, levels[1:])
    longer = reduce(DataFrame.unionByName, [
        x.select("lang", F.col(end).alias("phrase"), "a") for x in levels[2:] for end in ("prefix", "suffix")],
        phrases.select("lang", "phrase", "a").limit(0))
    largest = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = (phrases.join(largest, ["lang", "phrase"], "left")
           .where("longer IS NULL OR longer < a").join(totals, "lang"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(own).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))

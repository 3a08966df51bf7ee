"""Packing tokenized documents into fixed-length sequences: concatenate and cut."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm import wordhash
from carespark.llm.memory import release_memory
from carespark.session import fresh_work_dir

SEQUENCE = 4096
#: Distinct words a worker remembers; beyond it the memory starts anew.
REMEMBERED = 500_000
#: Characters tokenized at a time.
PORTION = 2_000_000
#: Documents cut into pieces at a time.
TOGETHER = 500
#: How byte-level tokenizers spell a space.
SPACE = "\u0120"
#: Marks that may follow a word and are tokens apart from it.
MARKS = b".,:;!?%$#&*|"
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_MARK = np.isin(np.arange(256), list(MARKS))
ASCII_WORD = np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def without_marks(words: wordhash.Words) -> wordhash.Words:
    """``words`` in lower case, as far as they are ASCII, with the marks that end one as a word of their own.

    Only marks after an ASCII letter or digit or a letter of U+00C0 to U+00FF
    are split off: those stay letters and digits when lower-cased.
    """
    data, starts, ends = words.data, words.starts, words.ends
    if not len(starts):
        return words
    plain = np.maximum.accumulate(np.where(IS_MARK[data], 0, np.arange(1, len(data) + 1, dtype=np.int32)))
    cut = plain[ends - 1].astype(np.int64)  # after the last byte that is no mark
    last, before = data[cut - 1], data[cut - 2]
    latin = (before == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)  # not the signs of times and division
    cut = cut[(cut > starts) & (cut < ends) & (ASCII_WORD[last] | latin)]
    starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    return words._replace(data=LOWER[data], starts=starts, ends=ends, first=np.searchsorted(starts, words.texts))


class WordTokenizer:
    """Token ids of whole texts, with each distinct word tokenized once.

    For byte-level tokenizers that lower-case, drop white space and never
    join what it separates, or letters and punctuation, into one token: a
    text's ids are then the ids of its words in a row.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers
        self.whole = Tokenizer.from_file(path)
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Adds ``words``, each as its letters and the marks after them if that is all it has.

        Letters go to the model directly, past the search for parts; those of
        ASCII are already spelled as the model wants them.
        """
        parts = {}
        for word in words:
            body = word.rstrip(MARKS)
            if body.isalpha():
                parts[word] = (body.lower(), word[len(body):])
            else:
                # A letter that lower-cases to one with a mark of its own joins the marks after it.
                letters = body.decode("utf-8", "replace")
                alone = letters.isalpha() and letters[-1].lower().isalpha()
                parts[word] = (body, word[len(body):]) if alone else (word, b"")
        fresh = {part for found in parts.values() for part in found} - self.known.keys()
        spelled = [(x, x.decode()) for x in fresh if x.isalpha()]
        letters = [x for x in fresh if not x.isascii() and x.decode("utf-8", "replace").isalpha()]
        if letters:
            normal = self.whole.normalizer.normalize_str(b" ".join(letters).decode()).split(" ")
            letters, normal = zip(*[(x, y if y.isalpha() else "") for x, y in zip(letters, normal, strict=True)])
            coded = self.bytes.pre_tokenize_str(" ".join(normal))[0][0].split(SPACE) if any(normal) else normal
            spelled += [(x, y) for x, y in zip(letters, coded, strict=True) if y]
        tokenize = self.whole.model.tokenize
        self.known.update((x, array("I", [t.id for t in tokenize(y)]).tobytes()) for x, y in spelled)
        others = list(fresh - self.known.keys())
        rows = self.whole.encode_batch_fast([x.decode("utf-8", "replace") for x in others], add_special_tokens=False)
        self.known.update((x, array("I", row.ids).tobytes()) for x, row in zip(others, rows))
        self.known.update((word, self.known[body] + self.known[marks]) for word, (body, marks) in parts.items()
                          if word != body)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last end.

        Null texts have none.  Words are grouped by hash first, so that only
        distinct ones are looked up.
        """
        words = without_marks(wordhash.split(pa.array(texts, pa.string())))
        codes, hashes = pd.factorize(wordhash.word_hashes(words))
        which = np.empty(len(hashes), np.int64)
        which[codes[::-1]] = np.arange(len(codes))[::-1]
        data = words.data.tobytes()
        distinct = [data[i:j] for i, j in zip(words.starts[which].tolist(), words.ends[which].tolist())]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if missing := set(distinct) - self.known.keys():
            self.learn(missing)
        found = [self.known[x] for x in distinct]
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        starts, counts = np.cumsum(sizes) - sizes, sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], counts)
        return np.frombuffer(b"".join(found), "<u4")[places], ends[words.first]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def portions(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive rows with about ``PORTION`` characters of text, or one longer text."""
    part = rows["text"].str.len().fillna(0).cumsum() // PORTION
    for _, found in rows.groupby(part, sort=False):
        yield found


def tail_cuts(total: int, length: int) -> list[int]:
    """Ends of the sequences after the last full one.

    What is left is cut at powers of two, largest first: sequences of such
    lengths need no padding.
    """
    cuts, at = [], total - total % length
    for bit in reversed(range(length.bit_length())):
        if (total % length) >> bit & 1:
            at += 1 << bit
            cuts.append(at)
    return cuts


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = SEQUENCE,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents laid end to end in sequences of ``length`` tokens.

    Returns one row per piece: the document's id, ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian 32-bit token
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    The first pass tokenizes every document once, closes it with ``end_id``
    and writes the ids and each document's place within its partition to the
    shared folder.  Prefix sums over the partitions' totals, one row each,
    then give every document its place in the whole stream, and each is cut
    where fixed windows end.  Only the last window can be partial; it is cut
    at powers of two.  Null and empty texts hold the end id alone; repeated
    rows are packed each; no rows give no pieces.
    """
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, place, kind = TaskContext.get().partitionId(), 0, "<u2" if narrow else "<u4"
        for batch in batches:
            for rows in portions(batch):
                ids, ends = _tokenizer(tokenizer).encode(rows["text"].tolist())
                sizes = np.diff(ends) + 1
                ids = np.insert(ids, ends[1:], end_id).astype(kind)
                ends = np.cumsum(sizes)
                data, width = ids.tobytes(), ids.itemsize
                yield pd.DataFrame({
                    "id": rows["id"], "part": part, "place": place + ends - sizes, "n": sizes,
                    "ids": [data[(e - n) * width:e * width] for e, n in zip(ends.tolist(), sizes.tolist())]})
                place += len(ids)
        # A process that goes on to other stages keeps no words for them.
        _tokenizer(tokenizer).known.clear()
        release_memory()

    from tokenizers import Tokenizer
    narrow = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    path = fresh_work_dir(spark, "packing")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .mapInPandas(tokens, f"id {kind}, part int, place bigint, n bigint, ids binary")
     .write.option("compression", "zstd").parquet(path))
    stream = spark.read.parquet(path)
    totals = stream.groupBy("part").agg(F.sum("n").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    full, cuts = total - total % length, tail_cuts(total, length)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = np.array([full, *cuts], "int64")
        for batch in (whole[i:i + TOGETHER] for whole in batches for i in range(0, len(whole), TOGETHER)):
            rows = []
            for doc, first, n, ids in zip(batch["id"], batch["place"], batch["n"], batch["ids"]):
                ids = np.frombuffer(ids, "<u2" if narrow else "<u4").astype("<u4")
                ends = [*range((first // length + 1) * length, min(first + n, full + 1), length),
                        *(c for c in cuts if first < c < first + n), first + n]
                at = first
                for end in dict.fromkeys(ends):
                    k = int(np.searchsorted(edges, at, "right")) - 1
                    seq, off = (at // length, at % length) if k < 0 else (full // length + k, at - edges[k])
                    rows.append((doc, at - first, end - at, ids[at - first:end - first].tobytes(), n, seq, off))
                    at = end
            yield pd.DataFrame(rows, columns=names)

    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return (stream.join(F.broadcast(bases), "part")  # one row per partition of the first pass
            .select("id", (F.col("place") + F.col("base")).alias("place"), "n", "ids")
            .mapInPandas(pieces, f"`{id_col}` {kind}, start bigint, length bigint, ids binary, "
                                 "doc_tokens bigint, sequence_id bigint, offset bigint"))

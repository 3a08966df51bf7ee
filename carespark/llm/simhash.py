"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm.links import components
from carespark.llm.memory import release_memory
from carespark.plans.ordering import pin

BITS = 64
SEED = 42
#: Fingerprints that share blocks with more others than this are linked through midpoints.
CROWD = 128


def simhash(text: str | None, width: int = 3) -> int:
    """The signed 64-bit SimHash of the ``width``-word shingles of ``text``.

    A-Z are lower-cased and words end at ASCII white space.  Repeated
    shingles count each time; a text of fewer words is one shingle; a text
    without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends)]
    last = ends[width - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], SEED) for s, e in zip(starts, last)), np.uint64, len(last))
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """The SimHash of a text column as a bigint."""
    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        found = pd.Series([simhash(t, width) for t in texts], dtype="int64")
        release_memory()
        return found
    return prints(text)


def hex_digits(value: Column) -> Column:
    """A bigint's bits as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, distance: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at ``distance`` or fewer bits.

    ``prints`` has one distinct bigint column ``f``.  The bits are split into
    ``distance + 2`` blocks: a close pair keeps two of them intact, so pairs
    are sought among fingerprints that agree in two blocks, and verified.
    Where more than ``crowd`` fingerprints agree, pairs would grow with the
    square of the crowd.  There each fingerprint instead visits the values
    half the distance away; two are close exactly if they meet at one, and
    all that meet are linked to one of them.  No close pair is left apart.
    """
    edges = [round(i * BITS / (distance + 2)) for i in range(distance + 3)]
    blocks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [_signed(x | y) for x, y in combinations(blocks, 2)]
    keyed = prints.select("f", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("f").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("key")).select("f", "key.*")
    sizes = keyed.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = pin(keyed.join(sizes, ["pair", "bits"]))
    few = shared.where(F.col("n") <= crowd).select("pair", "bits", "f")
    close = (few.withColumnRenamed("f", "a").join(few.withColumnRenamed("f", "b"), ["pair", "bits"])
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    near, far = distance // 2, (distance + 1) // 2
    flips = [(_signed(sum(1 << i for i in bits)), k <= near)
             for k in range(far + 1) for bits in combinations(range(BITS), k)]
    met = (shared.where(F.col("n") > crowd).select("f").distinct()
           .select("f", F.explode(F.array(*[
               F.struct(F.lit(m).cast("bigint").alias("flip"), F.lit(inner).alias("inner"))
               for m, inner in flips])).alias("x"))
           .select("f", F.col("f").bitwiseXOR(F.col("x.flip")).alias("middle"), "x.inner"))
    centre = F.min(F.when(F.col("inner"), F.col("f"))).over(Window.partitionBy("middle"))
    return close.union(met.select(F.col("f").alias("a"), centre.alias("b"))
                       .where("b IS NOT NULL AND a != b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 3, distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable over links, the own
    id included.  Null and empty texts have fingerprint zero and link like
    any other.  Rows without an id get the smallest id of their group, null
    if it has none.  Repeated rows stay; other columns are not read.
    """
    marked = pin(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), width).alias("f")))
    prints = marked.groupBy("f").agg(F.min("id").alias("first"))
    groups = components(near_links(prints.select("f"), distance)).withColumnRenamed("node", "f")
    linked = prints.join(groups, "f")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    moved = linked.join(lowest, "component").select("f", "lowest")
    named = prints.join(moved, "f", "left").select("f", F.coalesce("lowest", "first").alias("component_id"))
    return marked.join(named, "f").select(
        F.col("id").alias(id_col), F.col("f").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest id.

    Rows without an id stay, as nothing could name them; of rows equal in id
    and text one stays.
    """
    groups = near_duplicates(docs, id_col, text_col, width, distance)
    gone = (groups.groupBy(id_col).agg(F.max(F.col(id_col) == F.col("component_id")).alias("stays"))
            .where("NOT stays").select(id_col))
    return docs.join(gone, id_col, "left_anti").dropDuplicates([id_col, text_col]).select(docs.columns)

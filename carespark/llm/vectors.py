"""Near-duplicate embeddings by repeated random partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm import wordhash
from carespark.llm.links import components, spanning_links
from carespark.plans.ordering import pin

COSINE = 0.9
#: Share of the pairs at exactly the least cosine, without other links, that the passes find.
RECALL = 0.999
#: Vectors that are compared with each other at a time.
BLOCK = 2048
#: One in so many vectors shows where to cut a large table.
SAMPLED = 16
SIGNS = 50


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision, from lists of one length."""
    rows = pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def plan_passes(count: int, cosine: float, recall: float, block: int) -> tuple[int, int]:
    """Cells of about ``block`` vectors in each pass, and passes for the wanted recall.

    A random hyperplane parts two vectors with the chance of their angle over
    pi, and 2^k cells take k of them.  The cuts come from a sample and fall a
    little beside the planes, which parts fewer pairs than one more plane.
    """
    bits = max(0, math.ceil(math.log2(max(count, 1) / block)))
    together = (1 - math.acos(cosine) / math.pi) ** (bits + 1)
    return 1 << bits, math.ceil(math.log(1 - recall) / math.log(1 - together)) if bits else 1


def codes(unit: np.ndarray, ids: np.ndarray, sweep: int, seed: int) -> np.ndarray:
    """Random hyperplane signs of each vector, the first the most significant, then bits of its id.

    The latter spread vectors whose signs are all the same.
    """
    planes = np.random.default_rng([seed, sweep, unit.shape[1]]).normal(size=(unit.shape[1], SIGNS))
    signs = (unit @ planes > 0) @ (np.int64(1) << np.arange(62, 62 - SIGNS, -1, dtype=np.int64))
    salt = np.uint64((sweep + 1) * wordhash.BASE % wordhash.WORD)
    return signs | (wordhash.mix(ids.astype(np.uint64) ^ salt) >> np.uint64(SIGNS + 1)).astype(np.int64)


def close_links(vectors: DataFrame, count: int, cosine: float = COSINE, recall: float = RECALL,
                block: int = BLOCK, seed: int = 11) -> DataFrame:
    """Links ``(a, b)`` between close rows of ``vectors(id, v)``, of which there are ``count``.

    Each pass orders the vectors by the signs of their projections on its own
    random directions, cuts that order into cells of about ``block`` vectors
    and compares all within a cell.  Up to ``block`` vectors make one cell, so
    every pair is compared; beyond, the passes grow with the number of cells.
    Each cell returns a forest of its links.
    """
    cells, passes = plan_passes(count, cosine, recall, block)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, int, np.ndarray]]:
        for batch in batches:
            sizes = pc.list_value_length(batch["v"])
            for size in pc.unique(sizes).to_pylist():
                rows = batch.filter(pc.equal(sizes, size))
                unit, ids = _units(rows["v"]), rows["id"].to_numpy()
                for sweep in range(passes):
                    yield rows, size, sweep, codes(unit, ids, sweep, seed)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, sweep, code in coded(batches):
            yield pa.record_batch({"sweep": pa.array(np.full(len(rows), sweep, np.int32)), "code": pa.array(code)})

    def cut(table: pa.Table) -> pa.Table:
        code = np.sort(table["code"].to_numpy())
        return pa.table({"sweep": table["sweep"][:1],
                         "cuts": pa.array([code[np.arange(1, cells) * len(code) // cells]], pa.list_(pa.int64()))})

    cuts = {}
    if cells > 1:
        shown = vectors.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0)
        cuts = {r["sweep"]: np.array(r["cuts"]) for r in shown.mapInArrow(sample, "sweep int, code bigint")
                .groupBy("sweep").applyInArrow(cut, "sweep int, cuts array<bigint>").collect()}

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, size, sweep, code in coded(batches):
            cell = np.searchsorted(cuts.get(sweep, code[:0]), code, "right")
            place = {"sweep": np.full(len(rows), sweep, np.int32), "size": np.full(len(rows), size, np.int32),
                     "cell": cell.astype(np.int32)}
            yield pa.record_batch({k: pa.array(x) for k, x in place.items()} | {"id": rows["id"], "v": rows["v"]})

    def compared(table: pa.Table) -> pa.Table:
        unit, ids = _units(table["v"]), table["id"].to_numpy()
        a, b = ids[:0], ids[:0]
        for i in range(0, len(ids), 256):
            one, other = np.nonzero(unit[i:i + 256] @ unit[:i + 256].T >= cosine)
            apart = one + i > other
            a, b = spanning_links(np.append(a, ids[one[apart] + i]), np.append(b, ids[other[apart]]))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return (vectors.mapInArrow(dealt, "sweep int, size int, cell int, id bigint, v array<float>")
            .groupBy("sweep", "size", "cell").applyInArrow(compared, "a bigint, b bigint"))


def _counter(cosine: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Counts the rows close to each vector, itself included, between two parts of a group or within one."""
    def count(key: tuple, table: pa.Table) -> pa.Table:
        part, copies = table["part"].to_numpy(), table["copies"].to_numpy()
        unit = _units(table["v"])
        one, other = part == key[1].as_py(), part == key[2].as_py()
        links = np.zeros(len(part), np.int64)
        for i in range(0, int(one.sum()), BLOCK):
            rows = np.flatnonzero(one)[i:i + BLOCK]
            near = unit[rows] @ unit[other].T >= cosine
            links[rows] += near @ copies[other]
            if key[1] != key[2]:
                links[other] += copies[rows] @ near
        return pa.table({"id": table["id"], "component": table["component"], "links": links})
    return count


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = COSINE, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every row.

    Vectors are linked at a cosine of ``cosine`` or more, computed in double
    precision; ``component_id`` is the smallest id reachable.  Equal vectors
    are compared as one.  Random partitions find the groups; the links of each
    vector within its group are then counted in full, in blocks that only
    return counts, so large groups spread over many tasks.  Up to ``block``
    different vectors the result is exact.  Beyond, a group is split if no
    pass brings its parts together: ``recall`` is the chance to find a pair
    at exactly ``cosine`` that nothing else connects, and closer or better
    connected ones are found more surely.

    Vectors that are null, zero, empty or hold null or non-finite components
    link with nothing, nor do rows without an id.  Of rows with the same id
    the smallest vector stands for all.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = pin(rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("v"))
                  .where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
                  .groupBy("id").agg(F.min("v").alias("v")))
    distinct = pin(vectors.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    groups = pin(components(close_links(distinct.select("id", "v"), distinct.count(), cosine, recall, block)))
    sizes = (groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("parts", F.ceil(F.col("n") / BLOCK)))
    members = (groups.join(sizes, "component").join(distinct, groups["node"] == distinct["id"])
               .withColumn("part", F.pmod(F.xxhash64("id"), "parts")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
        F.least(p, "part").alias("one"), F.greatest(p, "part").alias("other")))
    links = (members.select("component", "id", "part", "copies", "v", F.explode(pairs).alias("pair"))
             .select("component", "pair.*", "id", "part", "copies", "v").groupBy("component", "one", "other")
             .applyInArrow(_counter(cosine), "id bigint, component bigint, links bigint")
             .groupBy("id", "component").agg(F.sum("links").alias("links")))
    found = distinct.join(links, "id", "left").select(
        "v", F.coalesce("component", "id").alias("component"), (F.coalesce("links", "copies") - 1).alias("links"))
    found = vectors.join(found, "v").select(F.col("id").alias("node"), "component", "links")
    ids = rows.select(F.col(id_col).alias("id"))
    return ids.join(found, ids["id"] == found["node"], "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))

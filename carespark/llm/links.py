"""Connected groups of linked ids, without gathering links in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.plans.ordering import pin


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id of the links ``a``-``b`` with the smallest id it is connected to."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
    return ids, ids[root]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    kept = pd.DataFrame({"a": np.empty(0, "int64"), "b": np.empty(0, "int64")})
    for batch in batches:
        both = pd.concat([kept, batch])
        ids, roots = spanning_links(both["a"].to_numpy("int64"), both["b"].to_numpy("int64"))
        kept = pd.DataFrame({"a": ids, "b": roots})[ids != roots]
    yield kept


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every id in ``links(a, b)``.

    ``component`` is the smallest id reachable.  Each task first reduces its
    own links to a forest.  The rest is joined by alternating star steps:
    every id links its larger, then its smaller neighbours to the smallest
    one it knows, until nothing changes.  The number of rounds grows with the
    logarithm of the longest chain, and links never outnumber the forest's.
    Links with a null end are ignored; no links give an empty result.
    """
    links = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).dropna()
    stars = pin(links.where("a != b").mapInPandas(_contract, "a bigint, b bigint"))
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        seen = state
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        stars = pin(smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                    .union(low.select("a", "low")).distinct())

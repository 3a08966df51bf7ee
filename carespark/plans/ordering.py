"""Exact positions in a sort order without one-partition windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pin(df: DataFrame) -> DataFrame:
    """Materialises ``df`` with a reliable checkpoint and reads it back.

    Range partitioning samples its boundaries each time its plan runs, so
    two branches of one plan could see different ranges; after the
    checkpoint every branch reads the same files, which also survive the
    loss of any executor.  Needs the session's ``spark.checkpoint.dir``.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        from carespark.session import shared_dir
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def positions(df: DataFrame, order: list[Column], groups: list[str] | None = None,
              out: str = "pos", ranges: int | None = None) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group in ``order``.

    A plain ``row_number`` over ``partitionBy(groups)`` sends a whole group to
    one task, and with no groups the whole table.  Here rows are first
    range-partitioned on (groups, order), so a group holding a third of all
    rows spans several ranges; rows are numbered within (range, group) and
    each (range, group) is shifted by the row counts of the same group in
    earlier ranges, a table with one row per (range, group).
    ``order`` must make the order total (end it with a unique key).
    """
    groups = groups or []
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = pin(df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in groups], *order)
                 .withColumn("_range", F.spark_partition_id()))
    local = F.row_number().over(Window.partitionBy("_range", *groups).orderBy(*order))
    counts = ranged.groupBy("_range", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_range", *groups,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.withColumn("_local", local)
    cond = reduce(lambda a, b: a & b,
                  [numbered[c].eqNullSafe(offsets[c]) for c in ["_range", *groups]])
    joined = numbered.join(offsets, cond).select(
        *[numbered[c] for c in numbered.columns], offsets["_off"])
    return (joined.withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_off"))

"""Arrival-order facts of the append-only logs: late rows, copies, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carespark.plans.ordering import pin


def max_before(df: DataFrame, order: str, value: str, out: str, buckets: int | None = None
               ) -> DataFrame:
    """Adds ``out``: the largest ``value`` among rows with a smaller ``order``.

    A running maximum over the whole table without a single-partition
    window: rows are range-partitioned on ``order``, each range computes its
    own running maximum, and the maxima of all earlier ranges (one row per
    range, broadcast) are folded in.  Rows equal in ``order`` are not
    ordered among themselves, so use this on keys that are unique or whose
    ties carry equal values.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = pin(df.repartitionByRange(n, order).withColumn("_range", F.spark_partition_id()))
    tops = ranged.groupBy("_range").agg(F.max(value).alias("_top"))
    earlier = tops.select("_range", F.max("_top").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    local = F.max(value).over(Window.partitionBy("_range").orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("_local", local)
            .join(F.broadcast(earlier), "_range")
            .withColumn(out, F.greatest("_local", "_earlier"))
            .drop("_range", "_local", "_earlier"))


def late_arrivals(requests: DataFrame) -> DataFrame:
    """Requests stamped earlier than some request that arrived before them."""
    base = requests.select("request_id", "ts")
    late = (max_before(base, "request_id", "ts", "max_prior_ts")
            .where(F.col("ts") < F.col("max_prior_ts")))
    return (late.dropDuplicates(["request_id"])
            .withColumn("lateness_seconds", F.expr(
                # An interval of wall-clock stamps; a difference of instants
                # would follow the session time zone's clock changes.
                "CAST(CAST(max_prior_ts - ts AS INTERVAL SECOND) AS BIGINT)")))


def delivery_duplicates(logs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per log: rows, distinct keys, repeated rows and keys whose copies differ.

    Copies of a key are compared through a hash of the whole row's JSON text
    (nested values and bytes by value, stamps to the microsecond, NULLs
    equal), so each key needs only its count and its distinct hashes.
    """
    parts = []
    for name, (df, key) in logs.items():
        row_hash = F.sha2(F.to_json(F.struct(*[
            F.hex(c).alias(c) if isinstance(df.schema[c].dataType, T.BinaryType)
            else F.col(c).cast("string").alias(c) if isinstance(df.schema[c].dataType, T.TimestampNTZType)
            else F.col(c)
            for c in df.columns])), 256)
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                      F.count_distinct(row_hash).alias("versions"))
        parts.append(per_key.agg(
            F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_ids"),
            F.count(F.when(F.col("versions") > 1, 1)).alias("conflicting_ids"))
            .select(F.lit(name).alias("table_name"), "total_rows", "distinct_ids",
                    (F.col("total_rows") - F.col("distinct_ids")).alias("repeated_rows"),
                    "conflicting_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

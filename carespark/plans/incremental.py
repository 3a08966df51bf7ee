"""Batch runs that resume from a stored high-water mark.

Each run reads only requests above the mark, writes its results to a folder
named by the mark it started from, and only then stores the new mark.  A run
that stops anywhere before that is repeated from the same mark and replaces
its own folder, whatever has arrived in the meantime.  Readers see the
folders below the stored mark, so half-written ones never show.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MARK = T.StructType([T.StructField("mark", T.LongType())])
#: The mark that the first run starts from; keys are not negative.
START = -1


def current_mark(spark: SparkSession, state: str) -> int:
    """The largest key whose results are complete, ``START`` before the first run."""
    try:
        top = spark.read.schema(MARK).parquet(f"{state}/marks").select(F.max("mark")).first()[0]
    except AnalysisException:
        return START
    return START if top is None else top


def run_increment(spark: SparkSession, source: DataFrame, state: str,
                  compute: Callable[[DataFrame], DataFrame], key: str = "request_id",
                  partition_by: tuple[str, ...] = ()) -> int | None:
    """One run: ``compute`` over the source rows above the mark, written to
    ``state/results/run=<mark>``; returns the new mark (None when nothing was new)."""
    mark = current_mark(spark, state)
    todo = source.where(F.col(key) > mark)
    top = todo.select(F.max(key)).first()[0]
    if top is None:
        return None
    writer = compute(todo.where(F.col(key) <= top)).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{state}/results/run={mark}")
    spark.createDataFrame([(int(top),)], MARK).coalesce(1).write.mode("append").parquet(f"{state}/marks")
    return int(top)


def results(spark: SparkSession, state: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete runs."""
    mark = current_mark(spark, state)
    if mark == START:
        return spark.createDataFrame([], schema)
    with_run = T.StructType([*schema.fields, T.StructField("run", T.LongType())])
    return (spark.read.schema(with_run).parquet(f"{state}/results")
            .where(F.col("run") < mark).select(*schema.fieldNames()))

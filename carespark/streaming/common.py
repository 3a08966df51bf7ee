"""Sources, exactly-once sinks and the run loop shared by the streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from carespark.schemas import TABLES


def log_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
               max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of log ``name`` in ``folder``.

    By default the stream takes the table ``<name>.parquet``, a single file
    or a folder of part files; ``glob`` picks files of ``folder`` instead.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # Streams refuse the plain path of a single file, but not a pattern that
    # matches it.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_sink(spark: SparkSession, path: str, schema: T.StructType,
              before_epoch: int | None = None) -> DataFrame:
    """The committed rows of a sink, optionally only of epochs before one.

    An empty or missing sink reads as an empty table of ``schema``.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if before_epoch is not None:
        df = df.where(F.col("epoch") < before_epoch)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Writes one batch's rows to its own epoch folder, replacing a partial
    or repeated earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def kept_number(value: DataFrame, path: str) -> int:
    """The number stored at ``path``; the first call computes ``value`` and stores it."""
    schema = T.StructType([T.StructField("number", T.LongType())])
    found = read_sink(value.sparkSession, path, schema).first()
    if not found:
        value.toDF("number").coalesce(1).write.mode("overwrite").parquet(path)
        found = value.sparkSession.read.schema(schema).parquet(path).first()
    return found.number


def unseen(batch: DataFrame, committed: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key no earlier batch committed, copies within the batch included.

    Only committed keys inside the batch's own key range are read; keys grow
    with arrival, so Parquet min/max statistics let the scan skip the files
    of older batches instead of re-reading the whole sink every batch.
    """
    low, high = batch.select(F.min(key), F.max(key)).first()
    if low is None:
        return batch.limit(0)
    near = committed.select(key).where(F.col(key).between(low, high))
    return batch.join(near, key, "left_anti")


def first_seen(batch: DataFrame, committed: DataFrame, key: str) -> DataFrame:
    """``unseen`` rows, one per key."""
    return unseen(batch, committed, key).dropDuplicates([key])


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
        until_done: bool = True) -> StreamingQuery:
    """Starts ``handle`` on every micro-batch; with ``until_done`` processes
    what is available now and waits for it.  A batch is kept while it is
    handled, so that its several actions read the source once."""
    def handle_once(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            handle(batch, epoch)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle_once).option("checkpointLocation", checkpoint)
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()

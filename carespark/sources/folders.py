"""Folders of stored files, read as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.schemas import FILES


def _empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the empty files in ``folder``, which Spark's file sources pass over."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    listing = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatusIterator(path)
    found = []
    while listing.hasNext():
        status = listing.next()
        if not status.getLen() and status.isFile():
            found.append(status.getPath().getName())
    return found


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file that lies directly in ``folder``: ``file_name``, ``length`` and ``content``.

    Every file counts, whatever its suffix, and empty ones too; only names
    that begin with ``_`` or ``.`` are hidden, as everywhere in Spark.
    Contents are only read if a query uses them.
    """
    listed = spark.read.format("binaryFile").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "length", "content")
    empty = [(name, 0, b"") for name in _empty_files(spark, folder) if name[0] not in "_."]
    return listed.unionByName(spark.createDataFrame(empty, FILES))


def leftover_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Every file with its checksum and the records that still name it; ``left_behind`` if none does.

    A file whose record was deleted should have gone with it, so one that is
    left behind marks a deletion that failed halfway.
    """
    named = records.groupBy("file_name").agg(F.array_sort(F.collect_list("record_id")).alias("record_ids"))
    facts = files.select("file_name", "length", F.sha2("content", 256).alias("content_sha256"))
    return (facts.join(named, "file_name", "left")
            .withColumn("record_ids", F.coalesce("record_ids", F.array().cast("array<bigint>")))
            .withColumn("left_behind", F.size("record_ids") == 0))

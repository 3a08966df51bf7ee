"""Snapshots of several tables that readers see all at once, and ids that are never given out again.

A snapshot is written to a folder of its own and then published by one small
row.  A run that stops before that leaves the published state as it was.  The
row also keeps the highest id that each table has ever held: after the newest
row of a table is deleted, the next one still gets an id of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PUBLISHED = "number bigint, folder string, highest map<string,bigint>"


def latest(spark: SparkSession, out: str) -> tuple[int, str | None, dict[str, int]]:
    """Number, folder and highest ids of the newest published snapshot below ``out``."""
    try:
        rows = spark.read.schema(PUBLISHED).parquet(f"{out}/published").orderBy(F.desc("number")).take(1)
    except AnalysisException:
        rows = []
    return (rows[0].number, f"{out}/{rows[0].folder}", rows[0].highest) if rows else (0, None, {})


def publish(spark: SparkSession, out: str, keys: dict[str, str], write: Callable[[str, dict[str, int]], None],
            read: Callable[[str, str], DataFrame]) -> str:
    """Runs ``write(folder, highest)`` on a new folder below ``out``, publishes it and returns it.

    ``keys`` names the id column of each table whose ids must never return;
    ``read(folder, table)`` reads a written table.
    """
    number, _, highest = latest(spark, out)
    name = f"snapshot-{uuid.uuid4().hex}"
    write(f"{out}/{name}", highest)
    top = {table: read(f"{out}/{name}", table).select(F.max(key)).first()[0] for table, key in keys.items()}
    highest = {table: max(top[table] or 0, highest.get(table, 0)) for table in keys}
    row = spark.createDataFrame([(number + 1, name, highest)], PUBLISHED)
    row.coalesce(1).write.mode("append").parquet(f"{out}/published")
    return f"{out}/{name}"

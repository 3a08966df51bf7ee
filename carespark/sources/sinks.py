"""Writers: table snapshots, append-only logs, stored bytes.

Parquet tables cannot be updated in place, and a table cannot be
overwritten while the same job reads it, so every mutation writes a new
snapshot to a folder other than the one it read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


class SameFolder(ValueError):
    """A snapshot would overwrite the table it is computed from."""


def write_snapshot(df: DataFrame, out: str, source: str | None = None,
                   partition_by: tuple[str, ...] = ()) -> None:
    """Writes ``df`` as the complete new table at ``out``.

    ``source`` is the folder the table was read from; writing over it would
    delete input rows before they are read, so it is refused.
    """
    if source is not None and os.path.normpath(out) == os.path.normpath(source):
        raise SameFolder(f"snapshot target {out} is the table being read")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)


def write_sorted(df: DataFrame, out: str, *keys: str) -> None:
    """Writes ``df`` in the order of ``keys``, so that reading a few of them skips the rest.

    Every file and every page in it covers a narrow range of keys, which
    Parquet notes beside it; ``keys`` should end in a column that tells the
    rows of a busy key apart, so that they can spread over several files.
    """
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(out)

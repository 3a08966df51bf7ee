"""Broadcasting catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_catalog(df: DataFrame) -> DataFrame:
    """``broadcast(df)`` for a table with a few rows per catalog entry.

    The catalog (symptoms, remedies, specialties, their links, the model's
    vocabulary) holds hundreds to a few thousand rows and does not grow with
    patients, doctors or requests, so its tables fit any task.  Use this for
    nothing that grows.
    """
    return F.broadcast(df)

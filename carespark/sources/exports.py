"""Clinic tables as CSV exports, read and written without changing a text.

An export has a header, quotes where a value needs them, and doubled quotes
within.  An empty field without quotes is NULL, one with quotes is ``''``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.plans.ordering import positions
from carespark.schemas import DEFAULTS, TABLES

_DIALECT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: What the reader gives for a quoted empty field, which it would else take for NULL: noncharacters that no text holds.
_EMPTY = "﷐﷑﷐"


class UnknownColumn(ValueError):
    """An export has a column that its table does not declare."""


def write_export(df: DataFrame, out: str) -> None:
    """Writes ``df`` to the new folder ``out``, one file per partition, in their order."""
    df.write.options(**_DIALECT, emptyValue='""', quoteAll="false").csv(out)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """All columns of an export as text.  Values may span lines, so a file is read by one task."""
    raw = spark.read.options(**_DIALECT, emptyValue=_EMPTY, multiLine="true").csv(path)
    return raw.select(*[F.when(F.col(f"`{c}`") != _EMPTY, F.col(f"`{c}`"))
                        .when(F.col(f"`{c}`").isNotNull(), "").alias(c) for c in raw.columns])


def omitted_defaults(table: str, columns: list[str]) -> dict[str, object]:
    """The declared default of every column of ``table`` that is not among ``columns``."""
    return {c: value for c, value in DEFAULTS.get(table, {}).items() if c not in columns}


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """``df`` with all columns of ``table`` in their declared types.

    Columns that ``df`` lacks get their declared default, or NULL without one;
    values that are there stay, NULLs included.  A value that does not fit its
    type fails the job.
    """
    declared = TABLES[table]
    if more := set(df.columns) - set(declared.fieldNames()):
        raise UnknownColumn(f"{table}: {', '.join(sorted(more))}")
    missing = omitted_defaults(table, df.columns)
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(missing.get(f.name)))
                       .cast(f.dataType).alias(f.name) for f in declared])


def load_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The clinic table ``table`` from its export."""
    return apply_defaults(read_export(spark, path), table)


def load_vocabulary(spark: SparkSession, path: str, column: str = "Symptom") -> DataFrame:
    """The items of a vocabulary export with their 1-based place in it: ``pos`` and ``symptom``.

    Files count in the order of their names.
    """
    rows = read_export(spark, path).select(
        F.col(column).alias("symptom"), F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_row"))
    return positions(rows, [F.col("_file").asc(), F.col("_row").asc()]).select("pos", "symptom")


def import_report(tables: dict[str, DataFrame], exported: dict[str, list[str]], texts: dict[str, str]) -> DataFrame:
    """One row per loaded row: its table, first column, main text, and the default it got.

    ``exported`` has the columns each export held, ``texts`` each table's main text column.
    """
    parts = []
    for name, df in tables.items():
        value = next(iter(omitted_defaults(name, exported[name]).values()), None)
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_id"),
                               F.col(texts[name]).alias("text"),
                               F.lit(None if value is None else str(value)).cast("string").alias("default_value")))
    return reduce(DataFrame.unionByName, parts)

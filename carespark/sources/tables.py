"""Reading the clinic tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carespark.schemas import LOG_KEYS, TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    # Nullability is not compared: Parquet writers differ in how they mark it.
    return [(f.name, _type_text(f.dataType)) for f in schema.fields]


def _type_text(dt: T.DataType) -> str:
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{_type_text(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{_type_text(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{_type_text(dt.keyType)},{_type_text(dt.valueType)}>"
    return dt.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: stored schema {found.simpleString()} "
            f"does not match declared {declared.simpleString()}")


def load_table(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Scan one table with its fixed schema.

    With ``strict`` the files' own schema (read from Parquet footers only) must
    equal the declared one, so a changed writer fails loudly instead of
    yielding NULL columns.
    """
    declared = TABLES[name]
    path = table_path(root, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def load_log(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """One row per key of an append-only log; repeated deliveries collapse.

    Rows sharing a key are exact copies, so any one of them stands for all.
    This costs one shuffle on the key; callers that aggregate by the key
    anyway should use ``load_table`` and let their own aggregate collapse
    the copies.
    """
    return load_table(spark, root, name, strict).dropDuplicates([LOG_KEYS[name]])

"""Data quality of the clinic tables: declared rules checked as Spark jobs.

The stored tables carry no enforced constraints, so NOT NULL rules, the
remedy-type domain, key uniqueness and references are reported here, each
table read once per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from carespark.plans.ordering import positions
from carespark.sources.tables import table_path

# Columns declared NOT NULL, per table.
NOT_NULL = {
    "symptoms": ("symptom_name",),
    "remedies": ("rec_name", "rec_type", "instructions"),
    "symptom_remedies": ("symptom_id", "rec_id"),
    "specialties": ("specialty_name",),
    "symptom_specialties": ("symptom_id", "specialty_id"),
    "doctors": ("name", "specialty_id"),
    "patients": ("name", "credential"),
}

# The allowed remedy types, matched exactly.
REMEDY_TYPES = ("Home Remedy", "Dietary", "Ayurvedic", "Tablet")

# Columns whose values must not repeat: every table's first column, plus the
# declared unique columns.
UNIQUE = {
    "symptoms": ("symptom_id", "symptom_name"),
    "remedies": ("rec_id",),
    "symptom_remedies": ("mapping_id",),
    "specialties": ("specialty_id", "specialty_name"),
    "symptom_specialties": ("map_id",),
    "doctors": ("doctor_id", "email"),
    "patients": ("user_id", "email"),
    "appointments": ("appointment_id",),
}

# Declared references: (child table, column, parent table, parent key).
REFERENCES = (
    ("symptom_remedies", "symptom_id", "symptoms", "symptom_id"),
    ("symptom_remedies", "rec_id", "remedies", "rec_id"),
    ("symptom_specialties", "symptom_id", "symptoms", "symptom_id"),
    ("symptom_specialties", "specialty_id", "specialties", "specialty_id"),
    ("doctors", "specialty_id", "specialties", "specialty_id"),
    ("appointments", "user_id", "patients", "user_id"),
    ("appointments", "doctor_id", "doctors", "doctor_id"),
)

# References of tables that patients own, checked where asked for.
PATIENT_REFERENCES = (
    ("health_history", "user_id", "patients", "user_id"),
    ("user_records", "user_id", "patients", "user_id"),
)

# Tables profiled when no names are given.
PROFILED = ("symptoms", "remedies", "symptom_remedies", "specialties", "symptom_specialties",
            "symptom_vocabulary", "doctors", "patients", "appointments", "symptom_requests",
            "web_requests", "disease_cases", "health_history", "user_records")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken rule: table, row id, column, rule and value."""
    parts = []
    for name, cols in NOT_NULL.items():
        df = tables[name]
        key = df.columns[0]
        checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                     F.lit("not_null").alias("rule"),
                                                     F.lit(None).cast("string").alias("value")))
                  for c in cols]
        if name == "remedies":
            checks.append(F.when(F.col("rec_type").isNotNull() & ~F.col("rec_type").isin(*REMEDY_TYPES),
                                 F.struct(F.lit("rec_type").alias("column_name"),
                                          F.lit("domain").alias("rule"),
                                          F.col("rec_type").alias("value"))))
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"),
                               F.explode(F.array_compact(F.array(*checks))).alias("v"))
                     .select("table_name", "row_id", "v.column_name", "v.rule", "v.value"))
    return _union(parts)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of key and unique columns found in two or more rows."""
    parts = []
    for name, cols in UNIQUE.items():
        df = tables[name]
        values = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                    F.col(c).cast("string").alias("value")) for c in cols])
        parts.append(df.select(F.explode(values).alias("v")).where(F.col("v.value").isNotNull())
                     .groupBy(F.col("v.column_name").alias("column_name"),
                              F.col("v.value").alias("value"))
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") >= 2)
                     .select(F.lit(name).alias("table_name"), "column_name", "value", "occurrences"))
    return _union(parts)


def find_orphans(tables: dict[str, DataFrame],
                 references: tuple[tuple[str, str, str, str], ...] = REFERENCES) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row.

    Pass ``REFERENCES + PATIENT_REFERENCES`` to check histories and records
    too.  A row is named by its first column, which for a history is the patient.
    """
    parts = []
    for child, col, parent, key in references:
        c = tables[child]
        keys = tables[parent].select(F.col(key).alias(col)).distinct()
        parts.append(c.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
                     .select(F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"),
                             F.col(c.columns[0]).alias("row_id"), F.col(col).alias("missing_value")))
    return _union(parts)


def cascade_delete(tables: dict[str, DataFrame], symptoms: tuple[int, ...] = (1, 2),
                   remedies: tuple[int, ...] = (1,), specialties: tuple[int, ...] = (1,)
                   ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """``(removed rows, new tables)`` for deleting the chosen catalog ids.

    Links of a removed symptom, remedy or specialty go with it, and so do the
    doctors of a removed specialty; appointments are left alone.
    """
    s, r, p = (list(map(int, x)) for x in (symptoms, remedies, specialties))
    gone = {
        "symptoms": F.col("symptom_id").isin(s),
        "remedies": F.col("rec_id").isin(r),
        "specialties": F.col("specialty_id").isin(p),
        "symptom_remedies": F.col("symptom_id").isin(s) | F.col("rec_id").isin(r),
        "symptom_specialties": F.col("symptom_id").isin(s) | F.col("specialty_id").isin(p),
        "doctors": F.col("specialty_id").isin(p),
    }
    removed = _union([tables[t].where(cond).select(F.lit(t).alias("table_name"),
                                                   F.col(tables[t].columns[0]).alias("row_id"))
                      for t, cond in gone.items()])
    kept = {t: tables[t].where(~F.coalesce(cond, F.lit(False))) for t, cond in gone.items()}
    return removed, kept


def profile_tables(spark: SparkSession, root: str, names: tuple[str, ...] = PROFILED
                   ) -> DataFrame:
    """Per name: whether the table exists, its columns and types, its rows."""
    col_type = "array<struct<name:string,type:string>>"
    parts = []
    for name in names:
        try:
            df = spark.read.parquet(table_path(root, name))
        except AnalysisException:
            df = None
        if df is None:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(False).alias("present"),
                F.lit(None).cast(col_type).alias("columns"),
                F.lit(None).cast("bigint").alias("row_count")))
            continue
        cols = F.array(*[F.struct(F.lit(f.name).alias("name"),
                                  F.lit(f.dataType.simpleString()).alias("type"))
                         for f in df.schema.fields])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("present"),
            cols.cast(col_type).alias("columns"), "row_count"))
    return _union(parts)


# Primary keys renumbered by a bulk load, and the references that follow them.
BULK_KEYS = {
    "symptoms": "symptom_id", "remedies": "rec_id", "symptom_remedies": "mapping_id",
    "specialties": "specialty_id", "symptom_specialties": "map_id", "doctors": "doctor_id",
    "patients": "user_id", "appointments": "appointment_id",
}


def bulk_load(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """``(new tables, new ids)``: rows renumbered from 1 in the order of their
    current ids, with every declared reference moved to the new parent id.

    A reference that names no parent must not come to name one, so it turns
    negative, which no new id is; loading the result again changes nothing.
    ``new ids`` has one row per loaded row: table_name, old_id, new_id.
    """
    placed = {name: positions(tables[name], [F.col(key).asc_nulls_last()], out="_new")
              for name, key in BULK_KEYS.items()}
    mapping = {name: placed[name].select(F.col(key).alias("old_id"), F.col("_new").alias("new_id"))
               for name, key in BULK_KEYS.items()}
    out = {}
    for name, key in BULK_KEYS.items():
        df = placed[name].withColumn(key, F.col("_new")).drop("_new")
        for child, col, parent, _ in REFERENCES:
            if child == name:
                df = (df.join(mapping[parent], F.col(col) == F.col("old_id"), "left")
                      .withColumn(col, F.coalesce("new_id", -F.abs(col))).drop("old_id", "new_id"))
        out[name] = df.select(*tables[name].columns)
    return out, _union([m.select(F.lit(name).alias("table_name"), "old_id", "new_id")
                        for name, m in mapping.items()])


def write_tables(tables: dict[str, DataFrame], out: str) -> None:
    """Writes each table as ``out/<name>.parquet``, replacing what was there."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(out, name))

"""Merging what the clinic tables hold more than once, with everything that points at it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.text import WHITESPACE, strip
from carespark.operators.triage import remedy_contents

#: Links of the catalog: table and its two columns that name a symptom, a remedy or a specialty.
LINKS = {"symptom_remedies": ("symptom_id", "rec_id"), "symptom_specialties": ("symptom_id", "specialty_id")}


def clean_catalog(symptoms: DataFrame, remedies: DataFrame, specialties: DataFrame, links: dict[str, DataFrame]
                  ) -> tuple[dict[str, DataFrame], DataFrame]:
    """``(cleaned tables, row report)`` without repeated symptoms, remedies and links.

    Symptoms are one if their names differ only in case and white space,
    remedies if all their texts are equal; the smallest id stays.  Links
    follow, repeated ones merge into the smallest id, and those that name
    nothing are dropped.  The report has one row per row of the four tables
    with the id it now goes by, NULL for dropped links.
    """
    name = F.lower(F.regexp_replace(strip("symptom_name"), f"[{WHITESPACE}]+", " "))
    known = {
        "symptom_id": symptoms.withColumn("kept_id", F.min("symptom_id").over(Window.partitionBy(name))),
        "rec_id": remedy_contents(remedies).withColumnRenamed("content_id", "kept_id"),
        "specialty_id": specialties.withColumn("kept_id", F.col("specialty_id"))}
    tables = {"symptoms": known["symptom_id"], "remedies": known["rec_id"]}
    for table, columns in LINKS.items():
        df, key = links[table], links[table].columns[0]
        for column in columns:
            target = known[column].select(column, F.col("kept_id").alias(f"_{column}"))
            df = df.join(target, column, "left")
        new = [F.col(f"_{column}") for column in columns]
        alive = new[0].isNotNull() & new[1].isNotNull()
        tables[table] = df.withColumn("kept_id", F.when(alive, F.min(key).over(Window.partitionBy(*new))))
    report = reduce(DataFrame.unionByName, [df.select(
        F.lit(table).alias("table_name"), F.col(_key(table, df, links)).alias("row_id"), "kept_id")
        for table, df in tables.items()])
    cleaned = {}
    for table, df in tables.items():
        stays = df.where(F.col(_key(table, df, links)) == F.col("kept_id"))
        if table in LINKS:
            stays = stays.withColumns({column: F.col(f"_{column}") for column in LINKS[table]})
            cleaned[table] = stays.select(*links[table].columns)
        else:
            cleaned[table] = stays.drop("kept_id")
    return cleaned, report


def _key(table: str, df: DataFrame, links: dict[str, DataFrame]) -> str:
    return links[table].columns[0] if table in links else df.columns[0]


def merged_accounts(patients: DataFrame) -> DataFrame:
    """``user_id`` and ``merged_into`` of every account that shares its email address with a smaller id.

    Addresses are compared stripped and lower-cased; missing and blank ones match nothing.
    """
    address = F.lower(strip("email"))
    first = patients.where(address != "").groupBy(address.alias("address")).agg(F.min("user_id").alias("merged_into"))
    return (patients.select("user_id", address.alias("address")).join(first, "address")
            .where("user_id != merged_into").select("user_id", "merged_into"))


def merge_accounts(patients: DataFrame, owned: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """``(new tables, report)``: merged accounts are gone, and rows of ``owned`` tables belong to those that stay.

    The report has one row per account that goes, with the number of rows that
    moved from it in each table.  No row of ``owned`` is lost or changed
    otherwise.
    """
    moved = merged_accounts(patients)
    tables, report = {"patients": patients.join(moved, "user_id", "left_anti").select(*patients.columns)}, moved
    for name, df in owned.items():
        tables[name] = (df.join(moved, "user_id", "left")
                        .withColumn("user_id", F.coalesce("merged_into", "user_id")).select(*df.columns))
        counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "user_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return tables, report

"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.plans.ordering import positions

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, size)``.

    Sources in code-point order, null last, get the ``weights`` in turn and
    divide ``share`` of the total size by them.  A target stops at ``most``
    times its source's size; the excess is shared out again by weight.  The
    outcome is one level per unit of weight at which the limited targets fill
    the total: with sources ordered by the level at which they reach their
    limit, those before the first one that stays below it are limited.  The
    windows run over one row per source, not per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
              .withColumn("limit", F.col("source_size") * most)
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level")))
                        .over(everyone)["level"])
            .select("source", "source_size",
                    F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target")))


def draw_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``(id, key, size, source, source_size, target, copies)`` of every row.

    A source's expected copies per document are its target over its size.
    Their prefix sums run over the source's documents in order of size, and
    one offset per source, drawn from ``seed`` and its name, is added; a
    document is taken once for each whole number its span crosses.  Ordering
    by size spreads the copies evenly over short and long documents, so the
    words taken stay within a document or two of the target.  Reruns agree.

    Null texts have size 0; a null source is a source of its own; repeated
    rows are drawn one by one.  ``key`` is equal only in rows equal in id and
    text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
                       word_count(F.col(text_col)).alias("size"), F.col(source_col).alias("source"))
    placed = positions(rows, [F.col("size"), F.col("id"), F.col("key")], ["source"])
    targets = source_targets(placed, weights, share, most)
    joined = placed.withColumnRenamed("source", "own").join(targets, F.expr("own <=> source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return joined.select(
        "id", "key", "size", "source", "source_size", "target",
        (F.floor(F.col("pos") * rate + offset) - F.floor((F.col("pos") - 1) * rate + offset)).alias("copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``docs`` with every row as often as ``draw_copies`` takes it, in the same columns.

    Rows equal in id and text divide their copies as evenly as they go.
    """
    taken = (draw_copies(docs, id_col, text_col, source_col, weights, share, most, seed)
             .groupBy("key").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")))
    row = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.struct("*").alias("row"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    own = F.floor(F.col("copies") / F.col("rows")) + (nth <= F.col("copies") % F.col("rows")).cast("int")
    return (row.join(taken.where("copies > 0"), "key").withColumn("own", own).where("own > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("own").cast("int")))).select("row.*"))

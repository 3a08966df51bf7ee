"""From raw documents to packed token sequences, in five stages.

``STAGES`` names each stage and its function of (spark, docs, root).  Every
stage reads the whole output of the one before, written as Parquet in
between, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm import language, mixing, packing, repeats, simhash
from carespark.llm.queries import tokenizer_path
from carespark.session import fresh_work_dir

#: Mean probability over a text's bytes below which no language prevails.
LEAST_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter or a prevailing language; fills in ``lang`` where it is null.

    Languages are learned from the documents that name theirs.  If none with
    a letter does, all that have a letter stay, and their ``lang`` stays null.
    """
    model = language.fit_language_model(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.language_of(model, F.col("text")))
    return (found.where((F.col("_found.label") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE))
            .withColumn("lang", F.coalesce("lang", "_found.label")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes passages that occur more than once, and documents of which nothing is left."""
    left = repeats.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes each document as often as its source's target weight asks."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the mix into sequences of equal length."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents below ``root``; intermediate tables go to the shared folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, root)

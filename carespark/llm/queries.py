"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm import filters, language, mixing, packing, pages, phrasebook, repeats, secrets, simhash, toxicity, vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    left = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of close others and its group."""
    return vectors.near_vectors(_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_pages(_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def _held_out(key: str) -> Column:
    """A fifth of all rows, by a checksum of their key, that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents").withColumn("held_out", _held_out("doc_id"))
    model = language.fit_language_model(docs.where("NOT held_out"))
    return (docs.select("doc_id", "held_out", language.language_of(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.label").alias("lang_pred"), "found.score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", _held_out("doc_id").alias("held_out"))
    model = toxicity.fit_toxicity_model(docs.where("NOT held_out"), _table(spark, root, "labels"))
    return (docs.select("doc_id", "held_out", toxicity.toxicity_of(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    drawn = mixing.draw_copies(_table(spark, root, "documents"))
    return drawn.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in 4,096-token sequences, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from every source, at each step of all their orders."""
    return filters.filter_interactions(_table(spark, root, "documents"), _table(spark, root, "labels"))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrasebook.mine_phrases(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets, found by patterns and by a model that learned from them."""
    docs = _table(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.fit_secret_model(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != secrets.MODEL)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_list(known), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))

"""The medical-record store kept current from the request log, with equal files stored once.

Below its work folder the stream keeps ``posts`` (all uploads and deletions
seen, without bytes), ``records`` and ``held`` (the store after each batch)
and ``contents`` (file bytes by checksum).  Record ids number the accepted
uploads, so a late upload moves the later ids, and with them what deletions
meant: each batch therefore replays the slim posts, and only the bytes that
the outcome needs and the store lacks are fetched from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carespark.operators import records
from carespark.schemas import USER_RECORDS, WEB_FORM
from carespark.streaming.common import first_seen, read_sink, run, write_epoch

_FORM = ("filename", "description", "record_id")
POSTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("route", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("form", T.StructType([WEB_FORM[c] for c in _FORM])),
    T.StructField("length", T.LongType()), T.StructField("content_sha256", T.StringType())])
#: Names that hold a file, with its checksum and the part of ``contents`` that has its bytes.
HELD = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("content_sha256", T.StringType()),
    T.StructField("length", T.LongType()), T.StructField("request_id", T.LongType()),
    T.StructField("part", T.LongType())])
CONTENTS = T.StructType([T.StructField("content_sha256", T.StringType()), T.StructField("content", T.BinaryType())])


def _posts(web: DataFrame) -> DataFrame:
    upload = F.col("route") == "upload_record"
    return web.select("request_id", "ts", "route", "user_id", F.struct(*[f"form.{c}" for c in _FORM]).alias("form"),
                      F.when(upload, F.length("file_content")).cast("bigint").alias("length"),
                      F.when(upload, F.sha2("file_content", 256)).alias("content_sha256"))


def _replay(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records left, files held)`` after all posts in request order."""
    accepted = records.ingest_records(posts.where("route = 'upload_record'").drop("route")).where("outcome = 'accepted'")
    deletions = records.record_deletions(accepted, posts.where("route = 'delete_record'").select(
        "request_id", "user_id", F.col("form.record_id").alias("record_id")))
    file = ["request_id", "content_sha256", "length"]
    events = accepted.select("file_name", *file).unionByName(
        deletions.where("outcome = 'deleted'").select("file_name", "request_id"), allowMissingColumns=True)
    last = events.groupBy("file_name").agg(F.max_by(F.struct(*file), "request_id").alias("f"))
    return (records.store_state(accepted, deletions).select(*USER_RECORDS.fieldNames()),
            last.where("f.content_sha256 IS NOT NULL").select("file_name", "f.*"))


def _state(spark: SparkSession, path: str, schema: T.StructType, epoch: int) -> DataFrame:
    """What the newest batch before ``epoch`` left at ``path``; every batch writes its folder."""
    return spark.read.schema(schema).parquet(f"{path}/epoch={epoch - 1}") if epoch else spark.createDataFrame([], schema)


def record_store_stream(web: DataFrame, log: DataFrame, work: str, checkpoint: str, until_done: bool = True):
    """Keeps the record store below ``work`` current.

    ``web`` streams the request log and ``log`` reads the same rows as a
    table.  A batch that repeats after a stop replaces its own folders.
    Content that no name holds any more is dropped: what else lies in its
    part moves to the batch's own part.  Parts that nothing refers to are
    deleted once the batch that left them is committed, if this run wrote
    them; ``unused_parts`` lists those of earlier runs.
    """
    posts, held, contents, table = (f"{work}/{p}" for p in ("posts", "held", "contents", "records"))
    written: set[int] = set()

    def drop_unused(spark: SparkSession, epoch: int) -> None:
        for part in written & set(unused_parts(spark, work, epoch)):
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{contents}/part={part}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            written.discard(part)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        drop_unused(spark, epoch)
        key = T.StructType([POSTS["request_id"]])
        write_epoch(_posts(first_seen(batch, read_sink(spark, posts, key, epoch), "request_id")), posts, epoch)
        left, files = _replay(read_sink(spark, posts, POSTS, epoch + 1))
        write_epoch(left, table, epoch)
        write_epoch(files, f"{work}/files", epoch)
        files = spark.read.parquet(f"{work}/files/epoch={epoch}")

        before = _state(spark, held, HELD, epoch).groupBy("content_sha256").agg(F.max("part").alias("part"))
        wanted = files.groupBy("content_sha256").agg(F.max("request_id").alias("request_id"))
        broken = before.join(wanted, "content_sha256", "left_anti").select("part").distinct()
        kept = before.join(broken, "part", "left_anti")
        moved = before.join(broken, "part").join(wanted, "content_sha256", "left_semi")
        missing = wanted.join(before, "content_sha256", "left_anti")
        low, high = missing.select(F.min("request_id"), F.max("request_id")).first()
        fetched = (log.where((F.col("route") == "upload_record") & F.col("request_id").between(low or 0, high or 0))
                   .select("request_id", F.col("file_content").alias("content")).join(missing, "request_id")
                   .dropDuplicates(["content_sha256"]).select("content_sha256", "content"))
        if moved.take(1):
            stored = spark.read.schema(CONTENTS.add("part", "long")).parquet(contents)
            fetched = fetched.unionByName(stored.join(moved, ["content_sha256", "part"]).select("content_sha256", "content"))
        fetched.write.mode("overwrite").parquet(f"{contents}/part={epoch}")
        written.add(epoch)
        parts = files.join(kept, "content_sha256", "left").withColumn("part", F.coalesce("part", F.lit(epoch).cast("long")))
        write_epoch(parts.select(*HELD.fieldNames()), held, epoch)

    query = run(web.where(F.col("route").isin("upload_record", "delete_record")), handle, checkpoint, until_done)
    if until_done:
        drop_unused(log.sparkSession, _next_epoch(log.sparkSession, held))
    return query


def _next_epoch(spark: SparkSession, held: str) -> int:
    """The number of batches whose state is stored."""
    top = read_sink(spark, held, T.StructType([T.StructField("epoch", T.LongType())])).select(F.max("epoch")).first()[0]
    return 0 if top is None else top + 1


def unused_parts(spark: SparkSession, work: str, epoch: int | None = None) -> list[int]:
    """Parts of ``contents`` that the store before batch ``epoch``, by default the newest, does not refer to."""
    epoch = _next_epoch(spark, f"{work}/held") if epoch is None else epoch
    parts = read_sink(spark, f"{work}/contents", T.StructType([HELD["part"]])).where(F.col("part") < epoch).distinct()
    return [x.part for x in parts.join(_state(spark, f"{work}/held", HELD, epoch), "part", "left_anti").collect()]


def stored_records(spark: SparkSession, work: str) -> DataFrame:
    """The records that are left."""
    return _state(spark, f"{work}/records", USER_RECORDS, _next_epoch(spark, f"{work}/held"))


def stored_contents(spark: SparkSession, work: str) -> DataFrame:
    """Every stored content once: its checksum, length, file names and records, and its bytes in ``content``."""
    held = _state(spark, f"{work}/held", HELD, _next_epoch(spark, f"{work}/held"))
    names = stored_records(spark, work).groupBy("file_name").agg(F.collect_list("record_id").alias("ids"))
    facts = (held.join(names, "file_name", "left").groupBy("content_sha256", "length", "part").agg(
        F.array_sort(F.collect_list("file_name")).alias("file_names"),
        F.array_sort(F.flatten(F.collect_list(F.coalesce("ids", F.array().cast("array<bigint>"))))).alias("record_ids")))
    stored = read_sink(spark, f"{work}/contents", T.StructType([*CONTENTS.fields, HELD["part"]]))
    return facts.join(stored, ["content_sha256", "part"]).drop("part")

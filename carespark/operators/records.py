"""Medical-record files: uploads, deletions, access and listings.

Uploads and deletions are replayed in ``request_id`` order without a loop:
record ids number the accepted uploads in order; a record is deleted by its
owner's first delete request after its upload; and the bytes stored under a
file name at any moment are those of the latest upload or delete event on
that name before it.  Each of these is a join or a grouped maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.functions.formats import compact_stamp, floor_second, size_label, stamp
from carespark.functions.text import or_default, safe_filename, strip
from carespark.plans.ordering import positions
from carespark.sources.tables import table_path

ALLOWED_TYPES = ("pdf", "png", "jpg", "jpeg")
ACCESS_ROUTES = ("view_record", "download_record")
RECORD_ROUTES = ("view_record", "download_record", "delete_record")


def upload_facts(web: DataFrame) -> DataFrame:
    """Upload posts with the ``length`` and ``content_sha256`` of their file in its place.

    Everything but the writer of the store works on these, so file bytes are
    read where they lie and never shuffled or checkpointed; a query that
    needs neither column does not read them at all.
    """
    return (web.where(F.col("route") == "upload_record")
            .select("request_id", "ts", "user_id", "form",
                    F.length("file_content").cast("bigint").alias("length"),
                    F.sha2("file_content", 256).alias("content_sha256"))
            .dropDuplicates(["request_id"]))


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Adds ``outcome`` to ``upload_facts``: the first failing check, else ``accepted``."""
    name = F.col("form.filename")
    ext = F.lower(F.substring_index(name, ".", -1))
    return uploads.withColumn("outcome", F.when(F.col("length").isNull(), "no_file")
                              .when(F.coalesce(name, F.lit("")) == "", "no_filename")
                              .when(~name.contains(".") | ~ext.isin(*ALLOWED_TYPES), "bad_type")
                              .otherwise("accepted"))


def ingest_records(uploads: DataFrame) -> DataFrame:
    """One row per upload: outcome and, when accepted, the record's fields.

    Accepted uploads are numbered 1, 2, ... in ``request_id`` order.  The
    stored name joins the user, the upload second and the sanitised name.
    """
    v = validate_uploads(uploads)
    ok = v.where(F.col("outcome") == "accepted").select(
        "request_id", "outcome", "user_id", "ts", "length", "content_sha256",
        safe_filename("form.filename").alias("safe"), strip("form.description").alias("typed"))
    numbered = positions(ok, [F.col("request_id").asc()], out="record_id")
    # A missing user prints as Python prints None inside the name template.
    user = F.coalesce(F.col("user_id").cast("string"), F.lit("None"))
    file_name = F.format_string("user%s_%s_%s", user,
                                compact_stamp("ts"), F.col("safe"))
    accepted = numbered.select(
        "request_id", "outcome", "record_id", "user_id", file_name.alias("file_name"),
        F.coalesce(F.nullif("typed", F.lit("")), F.col("safe")).alias("description"),
        floor_second("ts").alias("upload_date"),
        size_label("length").alias("size_label"),
        F.concat(F.lit("/uploads/"), file_name).alias("download_path"),
        "length", "content_sha256", "ts")
    others = v.where(F.col("outcome") != "accepted").select("request_id", "outcome")
    return accepted.unionByName(others, allowMissingColumns=True)


def record_deletions(records: DataFrame, deletes: DataFrame) -> DataFrame:
    """Outcome of each delete request, as if applied one by one in order.

    ``records`` are accepted uploads (record_id, user_id, file_name,
    request_id); ``deletes`` are delete posts (request_id, user_id, record_id).
    """
    rec = records.select("record_id", F.col("user_id").alias("owner"), "file_name",
                         F.col("request_id").alias("upload_req"))
    d = deletes.select("request_id", "user_id", "record_id")
    cand = (d.where(F.coalesce(F.col("record_id"), F.lit(0)) != 0)
            .join(rec, "record_id")
            .where((F.col("owner") == F.col("user_id")) & (F.col("request_id") > F.col("upload_req"))))
    first = cand.groupBy("record_id").agg(F.min("request_id").alias("request_id"),
                                          F.first("file_name").alias("file_name"))
    out = d.join(first.withColumn("_del", F.lit(True)), ["request_id", "record_id"], "left")
    return out.select(
        "request_id",
        F.when(F.coalesce(F.col("record_id"), F.lit(0)) == 0, "missing_id")
        .when(F.col("_del").isNotNull(), "deleted").otherwise("not_found").alias("outcome"),
        "record_id", F.when(F.col("_del").isNotNull(), F.col("file_name")).alias("file_name"))


def file_events(records: DataFrame, deletions: DataFrame) -> DataFrame:
    """Store events per file name: every accepted upload puts bytes, every
    performed deletion removes them."""
    puts = records.select("file_name", F.col("request_id").alias("event_req"),
                          F.col("length"), F.lit(True).alias("present"))
    drops = (deletions.where(F.col("outcome") == "deleted")
             .select("file_name", F.col("request_id").alias("event_req"),
                     F.lit(None).cast("bigint").alias("length"), F.lit(False).alias("present")))
    return puts.unionByName(drops)


def final_files(events: DataFrame) -> DataFrame:
    """Bytes stored under each name after the last event: name and length."""
    last = events.groupBy("file_name").agg(
        F.max_by(F.struct("present", "length"), "event_req").alias("e"))
    return last.where("e.present").select("file_name", F.col("e.length").alias("length"))


def store_state(records: DataFrame, deletions: DataFrame) -> DataFrame:
    """Records left after every upload and deletion, with their file state."""
    deleted = deletions.where(F.col("outcome") == "deleted").select("record_id")
    files = final_files(file_events(records, deletions))
    return (records.join(deleted, "record_id", "left_anti").join(files, "file_name", "left")
            .select("record_id", "user_id", "file_name", "description", "upload_date",
                    files["length"].isNotNull().alias("file_exists"), files["length"]))


def _current_at(requests: DataFrame, records: DataFrame, deletions: DataFrame) -> DataFrame:
    """Requests naming a record that exists when they arrive, with its owner."""
    rec = records.select("record_id", F.col("user_id").alias("owner_id"), "file_name",
                         F.col("request_id").alias("upload_req"))
    gone = (deletions.where(F.col("outcome") == "deleted")
            .select("record_id", F.col("request_id").alias("delete_req")))
    return (requests.join(rec, "record_id").join(gone, "record_id", "left")
            .where((F.col("upload_req") < F.col("request_id"))
                   & (F.col("delete_req").isNull() | (F.col("delete_req") > F.col("request_id")))))


def record_access(requests: DataFrame, records: DataFrame, deletions: DataFrame) -> DataFrame:
    """View and download requests: owner check, then the file at that moment."""
    r = requests.where(F.col("route").isin(*ACCESS_ROUTES)).select(
        "request_id", "route", "user_id", F.col("form.record_id").alias("record_id"))
    found = _current_at(r, records, deletions).where(F.col("owner_id") == F.col("user_id"))
    ev = file_events(records, deletions)
    at = (found.select("request_id", "file_name").join(ev, "file_name")
          .where(F.col("event_req") < F.col("request_id"))
          .groupBy("request_id").agg(F.max_by(F.struct("present", "length"), "event_req").alias("e")))
    hit = found.select("request_id", "file_name").join(at, "request_id", "left")
    out = r.join(hit, "request_id", "left")
    ok = F.coalesce(F.col("e.present"), F.lit(False))
    return out.select(
        "request_id",
        F.when(F.col("file_name").isNull(), "not_found").when(ok, "ok").otherwise("file_missing")
        .alias("outcome"),
        F.when(F.col("route") == "view_record", "inline").otherwise("attachment").alias("mode"),
        "record_id", "file_name", F.when(ok, F.col("e.length")).alias("length"))


def foreign_record_attempts(requests: DataFrame, records: DataFrame, deletions: DataFrame
                            ) -> DataFrame:
    """Record requests aimed at an existing record of another user."""
    r = requests.where(F.col("route").isin(*RECORD_ROUTES)).select(
        "request_id", "route", "user_id", F.col("form.record_id").alias("record_id"))
    cur = _current_at(r, records, deletions)
    return (cur.where(~F.col("owner_id").eqNullSafe(F.col("user_id")))
            .select("request_id", "route", "user_id", "record_id", "owner_id"))


def list_records(patients: DataFrame, state: DataFrame) -> DataFrame:
    """Per patient: records newest first with paths and sizes, and the total."""
    entry = F.struct(
        F.col("upload_date").alias("_d"), F.col("record_id").alias("_r"),
        F.col("record_id").alias("record_id"), "file_name",
        or_default("description", "Medical Document").alias("description"),
        stamp("upload_date").alias("upload_date"),
        F.concat(F.lit("/uploads/"), F.col("file_name")).alias("download_path"),
        F.when(F.col("file_exists"), size_label("length")).alias("file_size"))
    per_user = state.groupBy("user_id").agg(F.collect_list(entry).alias("rs"))
    ordered = F.reverse(F.array_sort("rs"))
    fields = ["record_id", "file_name", "description", "upload_date", "download_path", "file_size"]
    recs = F.transform(ordered, lambda x, i: F.struct((i + 1).cast("int").alias("pos"),
                                                      *[x[c].alias(c) for c in fields]))
    j = patients.select("user_id").join(per_user, "user_id", "left")
    empty = F.array().cast(per_user.select(recs.alias("r")).schema["r"].dataType)
    return j.select("user_id", F.coalesce(F.size("rs"), F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce(recs, empty).alias("records"))


def storage_by_user(state: DataFrame) -> DataFrame:
    """Records, records with bytes, and stored bytes per user."""
    per_name = state.groupBy("user_id", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("file_exists"), 1)).alias("present"),
        F.max("length").alias("length"))
    return per_name.groupBy("user_id").agg(
        F.sum("n").alias("records"), F.sum("present").alias("files_present"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def duplicate_files(records: DataFrame) -> DataFrame:
    """Users who uploaded equal bytes more than once."""
    return (records.groupBy("user_id", "content_sha256")
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.array_sort(F.collect_list("record_id")).alias("record_ids"))
            .where(F.col("uploads") >= 2))


def upload_outcomes_daily(uploads: DataFrame) -> DataFrame:
    """Daily upload attempts by outcome, and accepted bytes."""
    v = validate_uploads(uploads)
    o = F.col("outcome")
    return v.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"),
        *[F.count(F.when(o == k, 1)).alias(k) for k in ("accepted", "no_file", "no_filename",
                                                         "bad_type")],
        F.coalesce(F.sum(F.when(o == "accepted", F.col("length"))), F.lit(0))
        .cast("bigint").alias("accepted_bytes"))


def write_record_store(records: DataFrame, deletions: DataFrame, web: DataFrame, out: str) -> None:
    """Writes the tables ``files`` (bytes by name, last upload wins, deleted
    names dropped) before ``user_records``, so no row names unwritten bytes.

    This is the one step that reads file bytes: those of the uploads whose
    file is still in the store, found by request.
    """
    last = records.groupBy("file_name").agg(F.max("request_id").alias("request_id"))
    kept = last.join(final_files(file_events(records, deletions)), "file_name").select("request_id", "file_name")
    bytes_ = (web.where(F.col("route") == "upload_record").select("request_id", "file_content")
              .join(kept, "request_id").dropDuplicates(["request_id"]))
    bytes_.select("file_name", F.length("file_content").cast("bigint").alias("length"),
                  F.col("file_content").alias("content")).write.mode("overwrite").parquet(table_path(out, "files"))
    store_state(records, deletions).select("record_id", "user_id", "file_name", "description", "upload_date") \
        .write.mode("overwrite").parquet(table_path(out, "user_records"))

"""Jobs: each reads the clinic tables under ``root`` and returns one result.

Every job takes ``(spark, root)``, where ``root`` is a folder holding one
Parquet file per table, and returns a lazy DataFrame; nothing is collected.
Jobs whose result is also a table to keep (snapshots, logs) have a separate
writer in the operator modules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.operators import (
    accounts, arrivals, chat, clinic, demand, disease, merging, nearby, quality, records, recurrence,
    timeline, weblog,
)
from carespark.operators import appointments as appts
from carespark.operators import catalog as cat_ops
from carespark.operators import triage as tri
from carespark.plans import incremental, snapshots
from carespark.schemas import HEALTH_HISTORY, LOG_KEYS, USER_RECORDS
from carespark.session import fresh_work_dir
from carespark.streaming import recordstore, streams
from carespark.streaming.common import log_stream, read_sink
from carespark.sources import exports, folders, sinks
from carespark.sources.tables import load_log, load_table, table_path


def catalog(spark: SparkSession, root: str) -> tri.Catalog:
    return tri.Catalog(*[load_table(spark, root, n) for n in (
        "symptoms", "symptom_remedies", "remedies", "symptom_specialties", "specialties",
        "doctors")])


def triage_core(spark: SparkSession, root: str, carry: tuple[str, ...] = ()) -> DataFrame:
    cat = catalog(spark, root)
    return tri.triage_core(load_table(spark, root, "symptom_requests"),
                           tri.symptom_profile(cat), carry=carry)


def matched_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each symptom check with the symptoms it names; reads no other catalog table."""
    return tri.match_symptoms(load_table(spark, root, "symptom_requests"),
                              load_table(spark, root, "symptoms"))


def triage(spark: SparkSession, root: str) -> DataFrame:
    return triage_core(spark, root).select(*tri.TRIAGE_COLUMNS)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return load_log(spark, root, "symptom_requests")


def triage_bundle(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    profile = cat_ops.bundle_profile(cat, tri.symptom_profile(cat))
    core = tri.triage_core(load_table(spark, root, "symptom_requests"), profile,
                           carry=("symptoms_input",), extra=cat_ops.BUNDLE_EXTRA)
    return cat_ops.triage_bundle(core, cat.doctors)


def log_triage_history(spark: SparkSession, root: str) -> DataFrame:
    return demand.log_history_rows(triage_core(spark, root))


def latest_analysis(spark: SparkSession, root: str) -> DataFrame:
    return demand.latest_analysis(triage_core(spark, root))


def unmatched_tokens(spark: SparkSession, root: str) -> DataFrame:
    return demand.unmatched_tokens(_requests(spark, root), load_table(spark, root, "symptoms"))


def symptom_demand_daily(spark: SparkSession, root: str) -> DataFrame:
    return demand.symptom_demand_daily(matched_requests(spark, root), load_table(spark, root, "symptoms"))


def specialty_demand(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    core = tri.triage_core(load_table(spark, root, "symptom_requests"), tri.symptom_profile(cat))
    return demand.specialty_demand(core, tri.doctors_per_specialty(cat.doctors, cat.specialties))


def unserved_symptoms(spark: SparkSession, root: str) -> DataFrame:
    return demand.unserved_symptoms(triage_core(spark, root))


def symptom_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return demand.symptom_cooccurrence(matched_requests(spark, root))


def remedy_exposure(spark: SparkSession, root: str) -> DataFrame:
    return demand.remedy_exposure(triage_core(spark, root), load_table(spark, root, "remedies"))


def recurring_symptoms(spark: SparkSession, root: str) -> DataFrame:
    return demand.recurring_symptoms(matched_requests(spark, root))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.catalog_coverage(catalog(spark, root))


def symptom_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    return demand.symptom_trend_weekly(matched_requests(spark, root))


def heavy_users(spark: SparkSession, root: str) -> DataFrame:
    return demand.heavy_users(_requests(spark, root))


def approx_tokens_per_request_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return demand.token_quantiles(_requests(spark, root))


def triage_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    return demand.triage_volume_hourly(matched_requests(spark, root),
                                       load_table(spark, root, "symptom_requests"))


def approx_distinct_patients_per_symptom(spark: SparkSession, root: str) -> DataFrame:
    return demand.approx_distinct_patients(matched_requests(spark, root))


def approx_top_symptoms(spark: SparkSession, root: str) -> DataFrame:
    return demand.top_symptoms_monthly(matched_requests(spark, root))


def top_doctors_per_specialty(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.top_doctors_per_specialty(load_table(spark, root, "doctors"),
                                             load_table(spark, root, "specialties"))


def match_doctors_limited(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    cat = catalog(spark, root)
    core = tri.triage_core(load_table(spark, root, "symptom_requests"), tri.symptom_profile(cat))
    return cat_ops.match_doctors_limited(
        core, cat_ops.specialty_top_doctors(cat.doctors, cat.specialties, k), k)


def symptom_specialty_components(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.symptom_components(catalog(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.late_arrivals(load_table(spark, root, "symptom_requests"))


def delivery_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.delivery_duplicates({
        name: (load_table(spark, root, name), key) for name, key in LOG_KEYS.items()})


def web_posts(spark: SparkSession, root: str, *routes: str, columns: tuple[str, ...] = ()
              ) -> DataFrame:
    """One row per request of the given routes, copies collapsed.

    The route filter reaches the Parquet scan, and only ``columns`` (all
    when empty) travel through the de-duplicating shuffle.
    """
    web = load_table(spark, root, "web_requests")
    if routes:
        web = web.where(F.col("route").isin(*routes))
    if columns:
        web = web.select(*columns)
    return web.dropDuplicates(["request_id"])


_POST = ("request_id", "ts", "route", "user_id", "doctor_id", "form")


def doctor_directory(spark: SparkSession, root: str) -> DataFrame:
    return appts.doctor_directory(load_table(spark, root, "doctors"))


def _only(df: DataFrame, key: str, ids: list[int] | None) -> DataFrame:
    """The rows of the asked ids; the filter reaches the scan, which skips what a sorted table keeps elsewhere."""
    return df if ids is None else df.where(F.col(key).isin(ids))


def doctor_schedule(spark: SparkSession, root: str, doctor_ids: list[int] | None = None) -> DataFrame:
    """Every doctor's panel, or that of ``doctor_ids``."""
    return appts.doctor_schedule(_only(load_table(spark, root, "appointments"), "doctor_id", doctor_ids),
                                 load_table(spark, root, "patients"),
                                 load_table(spark, root, "doctors"))


def patient_appointments(spark: SparkSession, root: str, user_ids: list[int] | None = None) -> DataFrame:
    """Every patient's appointments, or those of ``user_ids``."""
    return appts.patient_appointments(_only(load_table(spark, root, "appointments"), "user_id", user_ids),
                                      load_table(spark, root, "doctors"))


def doctor_workload(spark: SparkSession, root: str) -> DataFrame:
    return appts.doctor_workload(load_table(spark, root, "appointments"),
                                 load_table(spark, root, "doctors"))


def appointment_clashes(spark: SparkSession, root: str) -> DataFrame:
    return appts.appointment_clashes(load_table(spark, root, "appointments"))


def stale_pending_appointments(spark: SparkSession, root: str, as_of: str = "2026-07-01"
                               ) -> DataFrame:
    return appts.stale_pending(load_table(spark, root, "appointments"), as_of)


def enrich_doctors(spark: SparkSession, root: str) -> DataFrame:
    return appts.enrich_doctors(load_table(spark, root, "doctors"),
                                load_table(spark, root, "specialties")).select(
        "doctor_id", F.col("specialty").alias("specialty_text"), "biography")


def specialty_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return appts.specialty_mismatch(load_table(spark, root, "doctors"),
                                    load_table(spark, root, "specialties"))


def doctor_availability(spark: SparkSession, root: str) -> DataFrame:
    return appts.doctor_availability(load_table(spark, root, "doctors"))


def book_appointments(spark: SparkSession, root: str) -> DataFrame:
    outcomes, _ = appts.book_appointments(web_posts(spark, root, "book_appointment", columns=_POST),
                                          load_table(spark, root, "appointments"))
    return outcomes


def booking_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    bookings = appts.booking_requests(web_posts(spark, root, "book_appointment", columns=_POST))
    return appts.booking_outcomes_daily(bookings, load_table(spark, root, "doctors"))


def apply_status_updates(spark: SparkSession, root: str) -> DataFrame:
    table, _ = appts.apply_status_updates(web_posts(spark, root, "update_status", columns=_POST),
                                          load_table(spark, root, "appointments"))
    return table.select("appointment_id", "user_id", "doctor_id", "status", "last_update")


def doctor_decisions(spark: SparkSession, root: str) -> DataFrame:
    return appts.doctor_decisions(web_posts(spark, root, "update_status", columns=_POST),
                                  load_table(spark, root, "appointments"))


def update_doctor_profiles(spark: SparkSession, root: str) -> DataFrame:
    return appts.update_doctor_profiles(
        web_posts(spark, root, "update_profile", columns=_POST),
        load_table(spark, root, "doctors")).select(
        "doctor_id", "specialty_id", "name", "specialty", "biography", "last_edit")


def register_patients(spark: SparkSession, root: str) -> DataFrame:
    outcomes, _ = accounts.register_patients(web_posts(spark, root, "patient_auth", columns=_POST),
                                             load_table(spark, root, "patients"))
    return outcomes


def register_doctors(spark: SparkSession, root: str) -> DataFrame:
    outcomes, _ = accounts.register_doctors(web_posts(spark, root, "doctor_auth", columns=_POST),
                                            load_table(spark, root, "doctors"))
    return outcomes


def email_collisions(spark: SparkSession, root: str) -> DataFrame:
    return accounts.email_collisions(load_table(spark, root, "patients"))


def failed_sign_ins(spark: SparkSession, root: str) -> DataFrame:
    return accounts.failed_sign_ins(
        web_posts(spark, root, "patient_auth", "doctor_auth", columns=_POST),
        load_table(spark, root, "patients"), load_table(spark, root, "doctors"))


def ingest_web_requests(spark: SparkSession, root: str) -> DataFrame:
    return weblog.route_summary(load_table(spark, root, "web_requests").select(
        "route", "request_id", "user_id", "doctor_id"))


def request_sessions(spark: SparkSession, root: str) -> DataFrame:
    return weblog.request_sessions(web_posts(spark, root, columns=_POST))


def route_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    return weblog.route_volume_hourly(web_posts(spark, root, columns=_POST))


def patient_activity(spark: SparkSession, root: str) -> DataFrame:
    return weblog.patient_activity(
        load_table(spark, root, "patients"), _requests(spark, root),
        web_posts(spark, root, "book_appointment", "upload_record", "chat", columns=_POST))


def ingest_symptom_requests(spark: SparkSession, root: str) -> DataFrame:
    return weblog.clean_symptom_requests(_requests(spark, root))


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    return records.upload_facts(load_table(spark, root, "web_requests"))


def _record_replay(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted records, delete outcomes, record requests)."""
    accepted = records.ingest_records(_uploads(spark, root)).where(F.col("outcome") == "accepted")
    posts = web_posts(spark, root, *records.RECORD_ROUTES, columns=_POST)
    deletes = posts.where(F.col("route") == "delete_record").select(
        "request_id", "user_id", F.col("form.record_id").alias("record_id"))
    return accepted, records.record_deletions(accepted, deletes), posts


def ingest_records(spark: SparkSession, root: str) -> DataFrame:
    return records.ingest_records(_uploads(spark, root)).select(
        "request_id", "outcome", "record_id", "user_id", "file_name", "description",
        "upload_date", "size_label", "download_path")


def delete_records(spark: SparkSession, root: str) -> DataFrame:
    return _record_replay(spark, root)[1]


def record_store_state(spark: SparkSession, root: str) -> DataFrame:
    accepted, deletions, _ = _record_replay(spark, root)
    return records.store_state(accepted, deletions)


def record_access(spark: SparkSession, root: str) -> DataFrame:
    accepted, deletions, posts = _record_replay(spark, root)
    return records.record_access(posts, accepted, deletions)


def foreign_record_attempts(spark: SparkSession, root: str) -> DataFrame:
    accepted, deletions, posts = _record_replay(spark, root)
    return records.foreign_record_attempts(posts, accepted, deletions)


def list_records(spark: SparkSession, root: str, user_ids: list[int] | None = None) -> DataFrame:
    """Every patient's record listing, or that of ``user_ids``."""
    accepted, deletions, _ = _record_replay(spark, root)
    return records.list_records(_only(load_table(spark, root, "patients"), "user_id", user_ids),
                                _only(records.store_state(accepted, deletions), "user_id", user_ids))


def patient_timeline(spark: SparkSession, root: str, user_ids: list[int] | None = None) -> DataFrame:
    """All events of every patient, or of ``user_ids``."""
    accepted, deletions, _ = _record_replay(spark, root)
    checks = tri.symptom_summaries(_only(load_table(spark, root, "symptom_requests"), "user_id", user_ids),
                                   load_table(spark, root, "symptoms"))
    return timeline.patient_timeline(
        checks, web_posts(spark, root, "book_appointment", "update_status", columns=_POST), accepted, deletions,
        load_table(spark, root, "appointments"), load_table(spark, root, "doctors"), user_ids)


def write_patient_timeline(spark: SparkSession, root: str, out: str) -> None:
    """Stores the timeline so that ``stored_timeline`` reads little more than the asked patients' events."""
    sinks.write_sorted(patient_timeline(spark, root), out, "user_id", "ts", "request_id")


def stored_timeline(spark: SparkSession, path: str, user_ids: list[int] | None = None) -> DataFrame:
    """The events of ``user_ids``, by default of all patients, from a stored timeline."""
    return _only(spark.read.parquet(path), "user_id", user_ids)


def write_lookup_tables(spark: SparkSession, root: str, out: str) -> None:
    """Stores the tables behind schedules twice: appointments by doctor, and by patient.

    ``doctor_schedule`` on ``out/by_doctor`` and ``patient_appointments`` on
    ``out/by_patient`` then read only the part of them that holds the asked ids.
    """
    table = {n: load_table(spark, root, n) for n in ("appointments", "patients", "doctors")}
    for folder, key in (("by_doctor", "doctor_id"), ("by_patient", "user_id")):
        sinks.write_sorted(table["appointments"], table_path(f"{out}/{folder}", "appointments"), key, "appointment_id")
        for name, own in (("patients", "user_id"), ("doctors", "doctor_id")):
            sinks.write_sorted(table[name], table_path(f"{out}/{folder}", name), own)


def scan_upload_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The files in the upload ``folder``, each with the records of the store that name it."""
    return folders.leftover_files(folders.scan_files(spark, folder), record_store_state(spark, root))


#: The text column that an import reports of each table.
MAIN_TEXTS = {"symptoms": "symptom_name", "doctors": "biography", "patients": "name", "appointments": "reason",
              "symptom_vocabulary": "symptom"}


def import_csv_export(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Loads the CSV exports below ``source``, writes them as tables to ``out`` and lists the rows."""
    columns = {}
    for name in MAIN_TEXTS:
        path = f"{source}/{name}"
        columns[name] = exports.read_export(spark, path).columns
        loaded = (exports.load_vocabulary(spark, path) if name == "symptom_vocabulary"
                  else exports.load_export(spark, path, name))
        sinks.write_snapshot(loaded, table_path(out, name), path)
    return exports.import_report({name: load_table(spark, out, name) for name in MAIN_TEXTS}, columns, MAIN_TEXTS)


def storage_by_user(spark: SparkSession, root: str) -> DataFrame:
    accepted, deletions, _ = _record_replay(spark, root)
    return records.storage_by_user(records.store_state(accepted, deletions))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    accepted = records.ingest_records(_uploads(spark, root)).where(F.col("outcome") == "accepted")
    return records.duplicate_files(accepted)


def upload_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    return records.upload_outcomes_daily(_uploads(spark, root))


def _chats(spark: SparkSession, root: str) -> DataFrame:
    return web_posts(spark, root, "chat", columns=(*_POST, "reply_status", "reply_body"))


def chat_outbound(spark: SparkSession, root: str) -> DataFrame:
    return chat.chat_outbound(_chats(spark, root))


def chat_replies(spark: SparkSession, root: str) -> DataFrame:
    return chat.chat_replies(_chats(spark, root)).drop("ts")


def triage_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """Triage of the chat messages that name symptoms of the catalog."""
    messages = _chats(spark, root).select("request_id", "user_id", "ts", F.col("form.message").alias("message"))
    cat = catalog(spark, root)
    return tri.with_facts(tri.named_symptoms(messages, cat.symptoms), tri.symptom_profile(cat)).select(
        *[c for c in tri.TRIAGE_COLUMNS if c != "outcome"])


def chat_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    return chat.chat_outcomes_daily(chat.chat_replies(_chats(spark, root)))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return disease.disease_features(load_table(spark, root, "disease_cases"),
                                    load_table(spark, root, "symptom_vocabulary"))


def disease_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def fit_disease_model(spark: SparkSession, root: str) -> DataFrame:
    return disease.holdout_predictions(_features(spark, root))


def evaluate_disease_model(spark: SparkSession, root: str) -> DataFrame:
    return disease.evaluate(disease.holdout_predictions(_features(spark, root)))


def predict_disease(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predictions with the model saved at ``model_path``, or one fitted now."""
    model = (disease.load_model(model_path) if model_path
             else disease.fit_disease_model(_features(spark, root)))
    return disease.predict_requests(model, web_posts(spark, root, "predict", columns=_POST),
                                    load_table(spark, root, "symptom_vocabulary"))


def vocabulary_gaps(spark: SparkSession, root: str) -> DataFrame:
    return disease.vocabulary_gaps(web_posts(spark, root, "predict", columns=_POST),
                                   load_log(spark, root, "disease_cases"),
                                   load_table(spark, root, "symptom_vocabulary"))


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: load_table(spark, root, n) for n in names}


_CLINIC = ("symptoms", "remedies", "symptom_remedies", "specialties", "symptom_specialties",
           "doctors", "patients", "appointments")


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rows(_tables(spark, root, quality.NOT_NULL))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_tables(spark, root, quality.UNIQUE))


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_orphans(_tables(spark, root, _CLINIC))


def cascade_delete(spark: SparkSession, root: str, symptoms=(1, 2), remedies=(1,),
                   specialties=(1,), out: str | None = None) -> DataFrame:
    """The removed rows; with ``out`` the six tables without them are written there."""
    removed, kept = quality.cascade_delete(
        _tables(spark, root, ("symptoms", "remedies", "symptom_remedies", "specialties",
                              "symptom_specialties", "doctors")), symptoms, remedies, specialties)
    if out:
        quality.write_tables(kept, out)
    return removed


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_tables(spark, root)


def bulk_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Old and new id of every row; with ``out`` the renumbered tables are written there."""
    tables, ids = quality.bulk_load(_tables(spark, root, _CLINIC))
    if out:
        quality.write_tables(tables, out)
    return ids


def clean_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The id that every row of the catalog goes by once it is cleaned; the cleaned tables are written to ``out``.

    Without ``out`` they go to a new folder of the shared one.
    """
    table = _tables(spark, root, ("symptoms", "remedies", "specialties", *merging.LINKS))
    cleaned, report = merging.clean_catalog(table["symptoms"], table["remedies"], table["specialties"],
                                            {name: table[name] for name in merging.LINKS})
    quality.write_tables(cleaned, out or fresh_work_dir(spark, "clean_catalog"))
    return report


def merge_patient_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The patient accounts merged into another, with what moved; the new tables are written to ``out``.

    Without ``out`` they go to a new folder of the shared one.
    """
    records_ = record_store_state(spark, root).select(*USER_RECORDS.fieldNames())
    tables, report = merging.merge_accounts(load_table(spark, root, "patients"), {
        "appointments": load_table(spark, root, "appointments"),
        "history_lines": load_table(spark, root, "health_history"), "records": records_})
    tables["health_history"], tables["user_records"] = tables.pop("history_lines"), tables.pop("records")
    quality.write_tables(tables, out or fresh_work_dir(spark, "merged_accounts"))
    return report


def doctor_profiles(spark: SparkSession, root: str) -> DataFrame:
    return clinic.doctor_profiles(load_table(spark, root, "web_requests"), load_table(spark, root, "doctors"))


def _clinic_state(spark: SparkSession, root: str, highest: dict[str, int] | None = None) -> dict[str, DataFrame]:
    posts = web_posts(spark, root, "patient_auth", "doctor_auth", "update_profile", "book_appointment",
                      "update_status", columns=_POST)
    return clinic.clinic_state(posts, *[load_table(spark, root, n) for n in ("patients", "doctors", "appointments")],
                               highest)


def clinic_state(spark: SparkSession, root: str) -> DataFrame:
    return clinic.state_rows(_clinic_state(spark, root))


def unoffered_decisions(spark: SparkSession, root: str) -> DataFrame:
    return clinic.unoffered_decisions(web_posts(spark, root, "update_status", columns=_POST),
                                      load_table(spark, root, "appointments"))


def lost_chat_questions(spark: SparkSession, root: str) -> DataFrame:
    return clinic.lost_chat_questions(_chats(spark, root))


def chronic_symptom_trends(spark: SparkSession, root: str) -> DataFrame:
    return clinic.chronic_symptom_trends(load_table(spark, root, "health_history"))


def triage_booking_conversion(spark: SparkSession, root: str) -> DataFrame:
    return clinic.triage_booking_conversion(
        triage_core(spark, root), web_posts(spark, root, "book_appointment", columns=_POST),
        load_table(spark, root, "doctors"))


def doctor_location_search(spark: SparkSession, root: str) -> DataFrame:
    return nearby.doctor_location_search(load_table(spark, root, "location_searches"),
                                         load_table(spark, root, "doctors"))


def nearest_specialists(spark: SparkSession, root: str) -> DataFrame:
    """The nearest doctor of each specialty that a searching patient's last symptom check calls for."""
    existing = load_table(spark, root, "specialties").select("specialty_id")
    links = load_table(spark, root, "symptom_specialties").select("symptom_id", "specialty_id").distinct()
    return nearby.nearest_specialists(
        load_table(spark, root, "location_searches"), matched_requests(spark, root).where("outcome = 'ok'"),
        links.join(existing, "specialty_id", "left_semi"), load_table(spark, root, "doctors"))


def predict_recurring_symptoms(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 5, 1),
                               model_path: str | None = None) -> DataFrame:
    """How likely patients report their current symptoms again within four weeks of ``day``.

    Uses the model saved at ``model_path``.  Without one, a model is learned
    from the lines before ``day`` and saved in a new folder below the shared one.
    """
    if not model_path:
        model_path = fresh_work_dir(spark, "recurrence_model")
        save_recurrence_model(spark, root, day, model_path)
    return recurrence.predict(LogisticRegressionModel.load(model_path), load_table(spark, root, "health_history"), day)


def _stream_dir(spark: SparkSession, name: str, work: str | None) -> str:
    return work or fresh_work_dir(spark, name)


def triage_stream(spark: SparkSession, root: str, work: str | None = None,
                  glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Runs the triage stream over what has arrived and reads its output."""
    work = _stream_dir(spark, "triage_stream", work)
    src = log_stream(spark, root, "symptom_requests", glob, max_files)
    streams.triage_stream(src, catalog(spark, root), f"{work}/out", f"{work}/checkpoint")
    return read_sink(spark, f"{work}/out", streams.TRIAGE_SCHEMA)


def booking_stream(spark: SparkSession, root: str, work: str | None = None,
                   glob: str | None = None, max_files: int | None = None) -> DataFrame:
    work = _stream_dir(spark, "booking_stream", work)
    src = log_stream(spark, root, "web_requests", glob, max_files).select(*_POST)
    streams.booking_stream(src, load_table(spark, root, "appointments"), f"{work}/out",
                           f"{work}/checkpoint")
    return read_sink(spark, f"{work}/out", streams.BOOKING_SCHEMA)


def appointment_state_stream(spark: SparkSession, root: str, work: str | None = None,
                             glob: str | None = None, max_files: int | None = None
                             ) -> DataFrame:
    work = _stream_dir(spark, "appointment_state_stream", work)
    src = log_stream(spark, root, "web_requests", glob, max_files).select(*_POST)
    streams.appointment_state_stream(src, f"{work}/changes", f"{work}/checkpoint")
    return streams.current_appointments(spark, load_table(spark, root, "appointments"),
                                        f"{work}/changes")


def chat_stream(spark: SparkSession, root: str, work: str | None = None,
                glob: str | None = None, max_files: int | None = None) -> DataFrame:
    work = _stream_dir(spark, "chat_stream", work)
    src = log_stream(spark, root, "web_requests", glob, max_files).select(
        *_POST, "reply_status", "reply_body")
    streams.chat_stream(src, f"{work}/out", f"{work}/checkpoint")
    return read_sink(spark, f"{work}/out", streams.CHAT_SCHEMA)


def windowed_symptom_counts_stream(spark: SparkSession, root: str, work: str | None = None,
                                   glob: str | None = None, max_files: int | None = None
                                   ) -> DataFrame:
    work = _stream_dir(spark, "windowed_symptom_counts_stream", work)
    src = log_stream(spark, root, "symptom_requests", glob, max_files)
    _, result = streams.windowed_symptom_counts(src, load_table(spark, root, "symptoms"), f"{work}/state",
                                                f"{work}/checkpoint")
    return result(spark)


def record_store_stream(spark: SparkSession, root: str, work: str | None = None, glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Runs the record-store stream over what has arrived and lists the stored contents."""
    work = _stream_dir(spark, "record_store_stream", work)
    source = log_stream(spark, root, "web_requests", glob, max_files)
    log = spark.read.schema(source.schema).parquet(f"{root}/{glob}" if glob else table_path(root, "web_requests"))
    recordstore.record_store_stream(source, log, work, f"{work}/checkpoint")
    return recordstore.stored_contents(spark, work).drop("content")


def triage_incremental(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One incremental run over the table (a rerun would take nothing new)."""
    work = _stream_dir(spark, "triage_incremental", work)
    cat = catalog(spark, root)
    profile = tri.symptom_profile(cat)
    incremental.run_increment(
        spark, load_table(spark, root, "symptom_requests"), work,
        lambda todo: tri.triage_core(todo, profile).select(*tri.TRIAGE_COLUMNS))
    return incremental.results(spark, work, streams.TRIAGE_SCHEMA)


def append_triage_history(spark: SparkSession, root: str, state: str) -> int | None:
    """Appends the history lines of requests not yet logged to ``state``,
    partitioned by day; returns the new mark.  ``triage_history`` reads them."""
    cat = catalog(spark, root)
    profile = tri.symptom_profile(cat)
    return incremental.run_increment(
        spark, load_table(spark, root, "symptom_requests"), state,
        lambda todo: demand.log_history_rows(tri.triage_core(todo, profile)),
        partition_by=("date_recorded",))


def triage_history(spark: SparkSession, state: str) -> DataFrame:
    """The history lines that ``append_triage_history`` has written."""
    return incremental.results(spark, state, HEALTH_HISTORY)


def write_snapshots(spark: SparkSession, root: str, out: str) -> str:
    """Writes the tables that the logged posts change, as one consistent state, and returns its folder.

    ``patients``, ``doctors`` and ``appointments`` are those after all
    sign-ups, edits, bookings and decisions in request order; ``files`` and
    ``user_records`` are the record store; ``status_outcomes`` tells what
    became of each decision and ``doctors_enriched`` has generated profiles.
    All but the last two can serve as the tables of a next run.

    Each run writes a folder of its own below ``out``, which
    ``snapshots.latest`` finds once all tables are complete.  Ids that an
    earlier snapshot held are not given out again, even if their rows are gone.
    """
    return snapshots.publish(
        spark, out, {"patients": "user_id", "doctors": "doctor_id", "appointments": "appointment_id"},
        lambda folder, highest: _write_state(spark, root, folder, highest), lambda folder, name: load_table(spark, folder, name))


def _write_state(spark: SparkSession, root: str, out: str, highest: dict[str, int]) -> None:
    for name, table in _clinic_state(spark, root, highest).items():
        sinks.write_snapshot(table.drop("created_by", "changed_by"), table_path(out, name), table_path(root, name))
    _, outcomes = appts.apply_status_updates(web_posts(spark, root, "update_status", columns=_POST),
                                             load_table(spark, root, "appointments"))
    sinks.write_snapshot(outcomes, table_path(out, "status_outcomes"))
    enriched = appts.enrich_doctors(load_table(spark, root, "doctors"), load_table(spark, root, "specialties"))
    sinks.write_snapshot(enriched, table_path(out, "doctors_enriched"))
    accepted, deletions, _ = _record_replay(spark, root)
    records.write_record_store(accepted, deletions, load_table(spark, root, "web_requests"), out)


def append_bookings(spark: SparkSession, root: str, bookings: DataFrame, out: str) -> None:
    """Writes the appointments table with the rows of ``booking_stream`` added."""
    table = load_table(spark, root, "appointments")
    new = bookings.select(*table.columns).join(table.select("appointment_id"), "appointment_id", "left_anti")
    sinks.write_snapshot(table.unionByName(new.select(*table.columns)), out, table_path(root, "appointments"))


def write_ingested_logs(spark: SparkSession, root: str, out: str) -> None:
    """Clean symptom checks by day, and one table per web route by day."""
    weblog.write_symptom_requests(weblog.clean_symptom_requests(_requests(spark, root)),
                                  f"{out}/symptom_requests")
    weblog.write_route_tables(load_table(spark, root, "web_requests"), f"{out}/web")


def write_chat_bodies(spark: SparkSession, root: str, out: str) -> None:
    """Request bodies of model questions, for the caller of the hosted model."""
    sinks.write_snapshot(chat.chat_outbound(_chats(spark, root)).where("kind = 'model'")
                         .select("request_id", "body"), out)


def save_disease_model(spark: SparkSession, root: str, out: str) -> None:
    """Fits on every labelled case and saves the model for later scoring."""
    disease.save_model(disease.fit_disease_model(_features(spark, root)), out)


def save_recurrence_model(spark: SparkSession, root: str, day: dt.date, out: str) -> None:
    """Learns from the health history before ``day`` which symptoms recur, and saves the model for later days."""
    recurrence.fit(load_table(spark, root, "health_history"), day).save(out)

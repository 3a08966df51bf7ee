"""Declared schemas of the clinic tables and request logs.

Reads use these schemas instead of inference, and ``sources.tables`` checks
each file's own schema against them before reading.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D = T.LongType(), T.StringType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SYMPTOMS = _struct(("symptom_id", L), ("symptom_name", S), ("description", S),
                   ("doctor_advice", S), ("priority", L))
REMEDIES = _struct(("rec_id", L), ("rec_name", S), ("rec_type", S),
                   ("instructions", S), ("disclaimer", S))
SYMPTOM_REMEDIES = _struct(("mapping_id", L), ("symptom_id", L), ("rec_id", L))
SPECIALTIES = _struct(("specialty_id", L), ("specialty_name", S), ("description", S))
SYMPTOM_SPECIALTIES = _struct(("map_id", L), ("symptom_id", L), ("specialty_id", L))
SYMPTOM_VOCABULARY = _struct(("pos", L), ("symptom", S))
DOCTORS = _struct(("doctor_id", L), ("name", S), ("specialty_id", L), ("rating", D),
                  ("experience", L), ("location_lat", D), ("location_lon", D),
                  ("availability", S), ("email", S), ("credential", S),
                  ("specialty", S), ("biography", S))
PATIENTS = _struct(("user_id", L), ("name", S), ("email", S), ("credential", S))
APPOINTMENTS = _struct(("appointment_id", L), ("user_id", L), ("doctor_id", L),
                       ("appointment_date", S), ("appointment_time", S),
                       ("status", S), ("reason", S))
SYMPTOM_REQUESTS = _struct(("request_id", L), ("user_id", L), ("symptoms_input", S),
                           ("ts", T.TimestampNTZType()))
WEB_FORM = _struct(("doctor_id", S), ("appointment_date", S), ("appointment_time", S),
                   ("reason", S), ("appointment_id", L), ("status", S), ("name", S),
                   ("specialty", S), ("biography", S), ("email", S), ("credential", S),
                   ("specialty_id", L), ("record_id", L), ("filename", S),
                   ("description", S), ("message", S),
                   ("symptoms", T.ArrayType(S, True)))
WEB_REQUESTS = _struct(("request_id", L), ("ts", T.TimestampNTZType()), ("route", S),
                       ("user_id", L), ("doctor_id", L), ("form", WEB_FORM),
                       ("file_content", T.BinaryType()), ("reply_status", L),
                       ("reply_body", S))
DISEASE_CASES = _struct(("case_id", L), ("symptoms", T.ArrayType(S, True)), ("label", S))
HEALTH_HISTORY = _struct(("user_id", L), ("symptom_name", S), ("remedy_suggested", S),
                         ("date_recorded", T.DateType()))
LOCATION_SEARCHES = _struct(("search_id", L), ("user_id", L), ("latitude", D), ("longitude", D),
                            ("radius_km", D), ("ts", T.TimestampNTZType()))
USER_RECORDS = _struct(("record_id", L), ("user_id", L), ("file_name", S),
                       ("description", S), ("upload_date", T.TimestampNTZType()))
FILES = _struct(("file_name", S), ("length", L), ("content", T.BinaryType()))

TABLES: dict[str, T.StructType] = {
    "symptoms": SYMPTOMS,
    "remedies": REMEDIES,
    "symptom_remedies": SYMPTOM_REMEDIES,
    "specialties": SPECIALTIES,
    "symptom_specialties": SYMPTOM_SPECIALTIES,
    "symptom_vocabulary": SYMPTOM_VOCABULARY,
    "doctors": DOCTORS,
    "patients": PATIENTS,
    "appointments": APPOINTMENTS,
    "symptom_requests": SYMPTOM_REQUESTS,
    "web_requests": WEB_REQUESTS,
    "disease_cases": DISEASE_CASES,
    "health_history": HEALTH_HISTORY,
    "location_searches": LOCATION_SEARCHES,
    "user_records": USER_RECORDS,
    "files": FILES,
}

# Values of columns that a source leaves out; a NULL in a column that is there stays NULL.
DEFAULTS: dict[str, dict[str, object]] = {"symptoms": {"priority": 1}, "appointments": {"status": "Pending"}}

# Keys of the append-only logs: rows that share one of these are repeated
# deliveries of the same request.
LOG_KEYS = {"symptom_requests": "request_id", "web_requests": "request_id",
            "disease_cases": "case_id"}

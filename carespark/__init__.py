"""carespark: clinic analytics as Spark DataFrame jobs.

Symptom triage, doctor matching, appointments, medical-record files, data
quality, disease prediction and chat preparation, computed over whole tables
of requests at once.  Every transform is a plain ``DataFrame -> DataFrame``
function; ``carespark.plans.jobs`` wires them to tables stored as Parquet.
"""

__version__ = "0.1.0"
